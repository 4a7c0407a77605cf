, t AS (SELECT DISTINCT cliente_id, data_hora FROM revenue),
g AS (
  SELECT cliente_id, data_hora,
         datediff('microsecond', lag(data_hora) OVER (PARTITION BY cliente_id ORDER BY data_hora), data_hora) / 3600000000.0 AS gap
  FROM t
)
SELECT cliente_id, count(*) AS distinct_times,
       CASE WHEN count(*) >= 2 THEN max(gap) END AS max_gap_hours,
       CASE WHEN count(*) >= 2 THEN avg(gap) END AS mean_gap_hours,
       CASE WHEN count(*) >= 2 THEN arg_max(gap, data_hora) END AS last_gap_hours
FROM g GROUP BY 1
