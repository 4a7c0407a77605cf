, d AS (
  SELECT CAST(data_hora AS DATE) AS trade_date, sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS fee_dec,
         count(*) AS rows_day
  FROM revenue GROUP BY 1
)
SELECT trade_date, CAST(fee_dec AS DOUBLE) AS fee_day, rows_day,
       CAST(sum(fee_dec) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS fee_cumulative
FROM d
