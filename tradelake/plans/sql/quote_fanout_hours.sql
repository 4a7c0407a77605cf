SELECT asset_symbol, data_hora_aproximada, count(*) AS quote_rows, count(DISTINCT horario_coleta) AS distinct_times,
       min(preco) AS min_preco, max(preco) AS max_preco,
       count(*) - count(DISTINCT (horario_coleta, preco, moeda, ativo_original)) AS exact_repeats
FROM quotes GROUP BY 1, 2 HAVING count(*) > 1
