, act AS (SELECT DISTINCT cliente_id, CAST(date_trunc('month', data_hora) AS DATE) AS month FROM revenue),
coh AS (SELECT cliente_id, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
lastm AS (SELECT max(month) AS m FROM act),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(g.k AS INTEGER) AS months_since
  FROM sizes s, LATERAL (SELECT unnest(range(0, datediff('month', s.cohort_month, (SELECT m FROM lastm)) + 1)) AS k) g
),
cnt AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS active_customers
  FROM act a JOIN coh c USING (cliente_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(c.active_customers, 0) AS active_customers,
       coalesce(c.active_customers, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN cnt c USING (cohort_month, months_since)
