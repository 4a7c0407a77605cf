, best AS (
  SELECT t.*, q.preco, q.horario_coleta,
         row_number() OVER (PARTITION BY t.rowid_ ORDER BY q.horario_coleta DESC, q.preco DESC) AS rk
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM trades) t
  JOIN quotes q ON q.asset_symbol = t.asset_symbol AND q.horario_coleta <= t.data_hora
                AND q.horario_coleta >= t.data_hora - INTERVAL 24 HOURS
)
SELECT b.transaction_id, b.cliente_id, b.asset_symbol, b.data_hora, b.preco AS preco_cotacao,
       b.horario_coleta AS timestamp_cotacao, b.quantidade * b.preco AS gross_value,
       (b.quantidade * b.preco) * 0.0025 AS fee_revenue
FROM best b JOIN customers c ON b.cliente_id = c.customer_id
WHERE b.rk = 1
