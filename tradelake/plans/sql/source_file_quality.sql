SELECT source_feed, arquivo_origem, count(*) AS raw_rows,
       count(*) FILTER (WHERE r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido) AS valid_rows,
       count(*) - count(*) FILTER (WHERE r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido) AS rejected_rows,
       (count(*) - count(*) FILTER (WHERE r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido)) / count(*) AS rejected_share
FROM trades_checked GROUP BY 1, 2
