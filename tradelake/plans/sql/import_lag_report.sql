SELECT source_feed, arquivo_origem, count(*) AS rows, count(data_hora) AS timed_rows,
       min(data_hora) AS min_data_hora, max(data_hora) AS max_data_hora,
       max(datediff('microsecond', data_hora, importado_em) / 3600000000.0) AS max_lag_hours,
       count(*) FILTER (WHERE importado_em > data_hora + INTERVAL 7 DAYS) AS late_rows,
       min(importado_em) AS first_import, max(importado_em) AS last_import
FROM trades_all GROUP BY 1, 2
