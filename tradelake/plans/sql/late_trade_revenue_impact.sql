, late_ids AS (
  SELECT DISTINCT transaction_id, importado_em FROM trades WHERE importado_em > data_hora + INTERVAL 7 DAYS
),
late_rev AS (
  SELECT r.* FROM (
    SELECT t.asset_symbol, t.data_hora, (t.quantidade * q.preco) * 0.0025 AS fee_revenue, q.preco, q.horario_coleta
    FROM trades t
    JOIN late_ids l ON t.transaction_id = l.transaction_id AND t.importado_em = l.importado_em
    JOIN quotes q ON t.data_hora_aproximada = q.data_hora_aproximada AND t.asset_symbol = q.asset_symbol
    JOIN customers c ON t.cliente_id = c.customer_id
  ) r
  WHERE r.fee_revenue > 0 AND r.preco > 0 AND r.horario_coleta <= r.data_hora
),
late AS (
  SELECT asset_symbol, CAST(date_trunc('month', data_hora) AS DATE) AS month, count(*) AS late_rows,
         CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS late_fee_total
  FROM late_rev GROUP BY 1, 2
),
alls AS (
  SELECT asset_symbol, CAST(date_trunc('month', data_hora) AS DATE) AS month, count(*) AS revenue_rows,
         CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total
  FROM revenue GROUP BY 1, 2
)
SELECT a.asset_symbol, a.month, a.revenue_rows, coalesce(l.late_rows, 0) AS late_rows, a.fee_total,
       coalesce(l.late_fee_total, 0.0) AS late_fee_total, coalesce(l.late_fee_total, 0.0) / a.fee_total AS late_fee_share
FROM alls a LEFT JOIN late l USING (asset_symbol, month)
