, fq AS (SELECT asset_symbol, data_hora_aproximada, min(horario_coleta) AS first_quote FROM quotes GROUP BY 1, 2)
SELECT t.transaction_id, t.asset_symbol, t.data_hora, t.data_hora_aproximada, t.cliente_id,
       CASE WHEN fq.first_quote IS NULL THEN 'no_quote_in_hour' ELSE 'only_later_quotes' END AS reason
FROM trades t LEFT JOIN fq USING (asset_symbol, data_hora_aproximada)
WHERE fq.first_quote IS NULL OR fq.first_quote > t.data_hora
