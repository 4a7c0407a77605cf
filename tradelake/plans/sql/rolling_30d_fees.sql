, d AS (
  SELECT cliente_id, CAST(data_hora AS DATE) AS trade_date, sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS fee_dec,
         count(*) AS rows_day
  FROM revenue GROUP BY 1, 2
)
SELECT cliente_id, trade_date, CAST(fee_dec AS DOUBLE) AS fee_day,
       CAST(sum(fee_dec) OVER w AS DOUBLE) AS fee_30d,
       CAST(sum(rows_day) OVER w AS BIGINT) AS rows_30d
FROM d
WINDOW w AS (PARTITION BY cliente_id ORDER BY trade_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
