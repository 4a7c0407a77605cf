, priced AS (
  SELECT t.cliente_id FROM trades t
  WHERE EXISTS (SELECT 1 FROM quotes q WHERE q.asset_symbol = t.asset_symbol
                AND q.data_hora_aproximada = t.data_hora_aproximada AND q.horario_coleta <= t.data_hora)
    AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.cliente_id)
)
SELECT cliente_id,
       CASE WHEN EXISTS (SELECT 1 FROM customer_feed f WHERE f.customer_id = p.cliente_id) THEN 'rejected' ELSE 'unknown' END AS reason,
       count(*) AS trade_rows
FROM priced p GROUP BY 1
