, activity AS (
  SELECT cliente_id, max(data_hora) AS last_trade, count(*) AS revenue_rows FROM revenue GROUP BY 1
),
ids AS (SELECT DISTINCT customer_id FROM customers)
SELECT i.customer_id, a.last_trade, coalesce(a.revenue_rows, 0) AS revenue_rows,
       CAST(floor(datediff('microsecond', a.last_trade, (SELECT latest FROM anchor)) / 86400000000) AS BIGINT) AS days_since_last
FROM ids i LEFT JOIN activity a ON i.customer_id = a.cliente_id
WHERE a.last_trade IS NULL OR a.last_trade < (SELECT latest FROM anchor) - INTERVAL 30 DAYS
