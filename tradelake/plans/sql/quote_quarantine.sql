SELECT source_feed, ativo_original AS ativo, preco, moeda, horario_coleta_text,
       list_filter([CASE WHEN NOT r_preco_positivo THEN 'preco_positivo' END,
                    CASE WHEN NOT r_horario_coleta_valido THEN 'horario_coleta_valido' END,
                    CASE WHEN NOT r_ativo_not_null THEN 'ativo_not_null' END,
                    CASE WHEN NOT r_moeda_usd THEN 'moeda_usd' END], lambda x: x IS NOT NULL) AS failed_rules
FROM quotes_checked
WHERE NOT (r_preco_positivo AND r_horario_coleta_valido AND r_ativo_not_null AND r_moeda_usd)
