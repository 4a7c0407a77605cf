SELECT cliente_id, CAST(date_trunc('month', data_hora) AS DATE) AS month, count(*) AS revenue_rows,
       count(DISTINCT transaction_id) AS distinct_trades,
       CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS gross_value_total,
       CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total
FROM revenue GROUP BY 1, 2
