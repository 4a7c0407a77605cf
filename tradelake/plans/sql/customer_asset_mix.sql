, m AS (
  SELECT cliente_id, asset_symbol, count(*) AS revenue_rows, sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS fee_dec
  FROM revenue GROUP BY 1, 2
)
SELECT cliente_id, asset_symbol, revenue_rows, CAST(fee_dec AS DOUBLE) AS fee_total,
       CAST(fee_dec AS DOUBLE) / CAST(sum(fee_dec) OVER (PARTITION BY cliente_id) AS DOUBLE) AS fee_share
FROM m
