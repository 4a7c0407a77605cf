SELECT horario_coleta, data_hora_aproximada, preco, moeda, asset_symbol, ativo_original,
       timezone('UTC', now()) AS processed_at
FROM quotes
