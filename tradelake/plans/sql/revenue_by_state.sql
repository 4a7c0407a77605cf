, by_state AS (
  SELECT pais, estado, count(*) AS revenue_rows, count(DISTINCT cliente_id) AS distinct_customers,
         CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total
  FROM revenue GROUP BY 1, 2
)
SELECT b.*, EXISTS (SELECT 1 FROM state_codes s WHERE s.pais = b.pais AND s.estado = b.estado) AS valid_pair
FROM by_state b
