SELECT asset_symbol, data_hora_aproximada, count(*) AS trade_rows, count(DISTINCT cliente_id) AS distinct_customers
FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.asset_symbol = t.asset_symbol AND q.data_hora_aproximada = t.data_hora_aproximada)
GROUP BY 1, 2
