SELECT asset_symbol, data_hora_aproximada, count(*) AS trade_rows,
       count(*) FILTER (WHERE tipo_operacao = 'COMPRA') AS buy_rows,
       count(*) FILTER (WHERE tipo_operacao = 'VENDA') AS sell_rows,
       CAST(sum(CAST(quantidade AS DECIMAL(38, 18))) AS DOUBLE) AS quantity_total,
       count(DISTINCT cliente_id) AS distinct_customers
FROM trades GROUP BY 1, 2
