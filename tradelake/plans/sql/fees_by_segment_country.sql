SELECT segmento, pais, count(*) AS revenue_rows, count(DISTINCT cliente_id) AS distinct_customers,
       CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS gross_value_total,
       CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total,
       CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS avg_ticket
FROM revenue GROUP BY 1, 2
