, per_trade AS (
  SELECT cliente_id, transaction_id, count(*) AS n, sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS fee_dec,
         arg_min(fee_revenue, (timestamp_cotacao, fee_revenue)) AS first_fee
  FROM revenue GROUP BY 1, 2
)
SELECT cliente_id, CAST(sum(n) AS BIGINT) AS revenue_rows, count(*) AS distinct_trades,
       sum(n) / count(*) AS inflation, CAST(sum(fee_dec) AS DOUBLE) AS fee_total,
       CAST(sum(CAST(first_fee AS DECIMAL(38, 18))) AS DOUBLE) AS fee_first_quote
FROM per_trade GROUP BY 1
