, c AS (
  SELECT asset_symbol, data_hora_aproximada, arg_max(preco, (horario_coleta, preco)) AS close
  FROM quotes WHERE asset_symbol IN ('BTC', 'GOLD', 'OIL', 'SILVER') GROUP BY 1, 2
)
SELECT asset_symbol, data_hora_aproximada, close,
       lag(data_hora_aproximada) OVER w AS prev_hour,
       CAST(datediff('hour', lag(data_hora_aproximada) OVER w, data_hora_aproximada) AS BIGINT) AS gap_hours,
       close / lag(close) OVER w - 1 AS "return"
FROM c WINDOW w AS (PARTITION BY asset_symbol ORDER BY data_hora_aproximada)
