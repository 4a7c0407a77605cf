SELECT transaction_id, data_hora, data_hora_aproximada, quantidade, tipo_operacao, moeda, cliente_id,
       canal, mercado, asset_symbol, unidade, commodity_code_original, ativo_original, arquivo_origem,
       importado_em, timezone('UTC', now()) AS processed_at
FROM trades
