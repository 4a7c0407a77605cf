, m AS (
  SELECT CAST(date_trunc('month', data_hora) AS DATE) AS month, cliente_id, count(*) AS n FROM revenue GROUP BY 1, 2
),
r AS (
  SELECT month, cliente_id,
         CASE WHEN rank() OVER (PARTITION BY month ORDER BY n DESC) <= 3
              THEN 'Top ' || CAST(rank() OVER (PARTITION BY month ORDER BY n DESC) AS VARCHAR) ELSE 'Outros' END AS label
  FROM m
),
span AS (SELECT cliente_id, min(month) AS first_month FROM r GROUP BY 1),
cal AS (
  SELECT s.cliente_id, CAST(g.month AS DATE) AS month
  FROM span s, LATERAL (SELECT unnest(generate_series(CAST(s.first_month AS TIMESTAMP),
                                                     CAST((SELECT max(month) FROM m) AS TIMESTAMP),
                                                     INTERVAL 1 MONTH)) AS month) g
),
lab AS (
  SELECT c.cliente_id, c.month, coalesce(r.label, 'Inativo') AS label
  FROM cal c LEFT JOIN r ON c.cliente_id = r.cliente_id AND c.month = r.month
),
w AS (SELECT *, lag(label) OVER (PARTITION BY cliente_id ORDER BY month) AS previous_label FROM lab)
SELECT cliente_id, month, previous_label, label AS new_label FROM w
WHERE previous_label IS NOT NULL AND previous_label <> label
