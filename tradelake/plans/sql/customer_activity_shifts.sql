, earning AS (
  SELECT cliente_id, CAST(data_hora AS DATE) AS day FROM revenue
  UNION ALL
  SELECT cliente_id, CAST(timezone('UTC', data_hora) AS DATE) FROM trade_history WHERE quantidade > 0 AND preco > 0
),
spans AS (
  SELECT cliente_id, min(day) AS first_day, (SELECT max(day) FROM earning) - min(day) AS span FROM earning GROUP BY cliente_id
),
placed AS (
  SELECT s.*, e.day - s.first_day AS place FROM spans s JOIN earning e USING (cliente_id) WHERE e.day > s.first_day
),
per_day AS (SELECT cliente_id, place, count(*) AS rows_that_day FROM placed GROUP BY ALL),
splits AS (
  SELECT s.cliente_id, s.first_day, s.span, d.d,
         sum(coalesce(p.rows_that_day, 0)) OVER (PARTITION BY s.cliente_id ORDER BY d.d) AS n1,
         sum(coalesce(p.rows_that_day, 0)) OVER (PARTITION BY s.cliente_id) AS n
  FROM spans s, unnest(generate_series(1, s.span)) AS d(d)
  LEFT JOIN per_day p ON p.cliente_id = s.cliente_id AND p.place = d.d
),
gains AS (
  SELECT *, round(CASE WHEN n1 > 0 THEN n1 * ln(n1 / d) ELSE 0 END
                  + CASE WHEN n > n1 THEN (n - n1) * ln((n - n1) / (span - d)) ELSE 0 END
                  - n * ln(n / span), 6) AS gain
  FROM splits WHERE d < span AND n > 0
)
SELECT cliente_id, first_day + CAST(d + 1 AS INTEGER) AS shift_date, CAST(n1 / d AS DOUBLE) AS rate_before,
       CAST((n - n1) / (span - d) AS DOUBLE) AS rate_after, gain
FROM gains QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY gain DESC, d) = 1
