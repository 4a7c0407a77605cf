SELECT cliente_id, asset_symbol,
       CAST(sum(CAST(CASE WHEN tipo_operacao = 'COMPRA' THEN quantidade ELSE 0 END AS DECIMAL(38, 18))) AS DOUBLE) AS bought_qty,
       CAST(sum(CAST(CASE WHEN tipo_operacao = 'VENDA' THEN quantidade ELSE 0 END AS DECIMAL(38, 18))) AS DOUBLE) AS sold_qty,
       CAST(sum(CAST(CASE WHEN tipo_operacao = 'COMPRA' THEN quantidade ELSE -quantidade END AS DECIMAL(38, 18))) AS DOUBLE) AS net_qty,
       count(*) AS trade_rows, max(data_hora) AS last_trade
FROM trades GROUP BY 1, 2
