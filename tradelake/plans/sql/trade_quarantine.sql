SELECT source_feed, transaction_id, data_hora_text, asset_code, quantidade, tipo_operacao, cliente_id,
       arquivo_origem, importado_em,
       list_filter([CASE WHEN NOT r_quantidade_positiva THEN 'quantidade_positiva' END,
                    CASE WHEN NOT r_data_hora_not_null THEN 'data_hora_not_null' END,
                    CASE WHEN NOT r_tipo_operacao_valido THEN 'tipo_operacao_valido' END,
                    CASE WHEN NOT r_asset_symbol_valido THEN 'asset_symbol_valido' END], lambda x: x IS NOT NULL) AS failed_rules
FROM trades_checked
WHERE NOT (r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido)
