SELECT moeda, count(*) AS revenue_rows, count(DISTINCT transaction_id) AS distinct_trades,
       CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS gross_value_total,
       CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total,
       coalesce(moeda = 'USD', false) AS is_usd
FROM revenue GROUP BY 1
