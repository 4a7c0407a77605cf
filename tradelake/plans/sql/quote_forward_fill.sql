, c AS (
  SELECT asset_symbol, data_hora_aproximada AS hour, max((horario_coleta, preco)) AS last
  FROM quotes WHERE asset_symbol IN ('BTC', 'GOLD', 'OIL', 'SILVER') GROUP BY 1, 2
),
span AS (SELECT asset_symbol, min(hour) AS lo, max(hour) AS hi FROM c GROUP BY 1),
grid AS (
  SELECT s.asset_symbol, g.hour FROM span s,
         LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS hour) g
),
f AS (
  SELECT g.asset_symbol, g.hour, c.last IS NULL AS filled,
         max(c.last) OVER (PARTITION BY g.asset_symbol ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src
  FROM grid g LEFT JOIN c ON g.asset_symbol = c.asset_symbol AND g.hour = c.hour
)
SELECT asset_symbol, hour, src[2] AS price, src[1] AS source_time, filled,
       datediff('microsecond', src[1], hour + INTERVAL 1 HOUR) / 3600000000.0 AS age_hours
FROM f
