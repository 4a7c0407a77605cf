SELECT cliente_id,
       CAST(sum(CAST(CASE WHEN tipo_operacao = 'VENDA' THEN gross_value ELSE 0 END AS DECIMAL(38, 18))) AS DOUBLE) AS sell_value,
       CAST(sum(CAST(CASE WHEN tipo_operacao = 'COMPRA' THEN gross_value ELSE 0 END AS DECIMAL(38, 18))) AS DOUBLE) AS buy_value,
       CAST(sum(CAST(gross_value_sinal AS DECIMAL(38, 18))) AS DOUBLE) AS net_value,
       count(*) AS revenue_rows
FROM revenue GROUP BY 1
