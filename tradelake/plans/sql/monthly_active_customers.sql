SELECT CAST(date_trunc('month', data_hora) AS DATE) AS month, count(DISTINCT cliente_id) AS active_customers,
       count(*) AS revenue_rows,
       CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total,
       CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) / count(DISTINCT cliente_id) AS fee_per_customer
FROM revenue GROUP BY 1
