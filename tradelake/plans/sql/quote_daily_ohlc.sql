SELECT asset_symbol, CAST(horario_coleta AS DATE) AS quote_date,
       arg_min(preco, (horario_coleta, preco)) AS open, max(preco) AS high, min(preco) AS low,
       arg_max(preco, (horario_coleta, preco)) AS close, count(*) AS quote_rows
FROM quotes GROUP BY 1, 2
