, by_cm AS (
  SELECT canal, mercado, count(*) AS revenue_rows, count(DISTINCT cliente_id) AS distinct_customers,
         CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS gross_value_total,
         CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total
  FROM revenue GROUP BY 1, 2
)
SELECT *, fee_total / (SELECT CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) FROM revenue) AS fee_share
FROM by_cm
