SELECT 'fact_transaction_assets' AS table_name, rule, passed, failed FROM (
  SELECT 'quantidade_positiva' AS rule, count(*) FILTER (WHERE r_quantidade_positiva) AS passed, count(*) FILTER (WHERE NOT r_quantidade_positiva) AS failed FROM trades_checked
  UNION ALL SELECT 'data_hora_not_null', count(*) FILTER (WHERE r_data_hora_not_null), count(*) FILTER (WHERE NOT r_data_hora_not_null) FROM trades_checked
  UNION ALL SELECT 'tipo_operacao_valido', count(*) FILTER (WHERE r_tipo_operacao_valido), count(*) FILTER (WHERE NOT r_tipo_operacao_valido) FROM trades_checked
  UNION ALL SELECT 'asset_symbol_valido', count(*) FILTER (WHERE r_asset_symbol_valido), count(*) FILTER (WHERE NOT r_asset_symbol_valido) FROM trades_checked)
UNION ALL
SELECT 'fact_quotation_assets', rule, passed, failed FROM (
  SELECT 'preco_positivo' AS rule, count(*) FILTER (WHERE r_preco_positivo) AS passed, count(*) FILTER (WHERE NOT r_preco_positivo) AS failed FROM quotes_checked
  UNION ALL SELECT 'horario_coleta_valido', count(*) FILTER (WHERE r_horario_coleta_valido), count(*) FILTER (WHERE NOT r_horario_coleta_valido) FROM quotes_checked
  UNION ALL SELECT 'ativo_not_null', count(*) FILTER (WHERE r_ativo_not_null), count(*) FILTER (WHERE NOT r_ativo_not_null) FROM quotes_checked
  UNION ALL SELECT 'moeda_usd', count(*) FILTER (WHERE r_moeda_usd), count(*) FILTER (WHERE NOT r_moeda_usd) FROM quotes_checked)
UNION ALL
SELECT 'dim_clientes', rule, passed, failed FROM (
  SELECT 'customer_id_not_null' AS rule, count(*) FILTER (WHERE r_customer_id_not_null) AS passed, count(*) FILTER (WHERE NOT r_customer_id_not_null) AS failed FROM customers_checked
  UNION ALL SELECT 'segmento_valido', count(*) FILTER (WHERE r_segmento_valido), count(*) FILTER (WHERE NOT r_segmento_valido) FROM customers_checked
  UNION ALL SELECT 'pais_valido', count(*) FILTER (WHERE r_pais_valido), count(*) FILTER (WHERE NOT r_pais_valido) FROM customers_checked)
UNION ALL
SELECT 'fact_transaction_revenue', rule, passed, failed FROM (
  SELECT 'gross_value_positivo' AS rule, count(*) FILTER (WHERE r_gross_value_positivo) AS passed, count(*) FILTER (WHERE NOT r_gross_value_positivo) AS failed FROM combos_checked
  UNION ALL SELECT 'fee_revenue_positivo', count(*) FILTER (WHERE r_fee_revenue_positivo), count(*) FILTER (WHERE NOT r_fee_revenue_positivo) FROM combos_checked
  UNION ALL SELECT 'customer_sk_not_null', count(*) FILTER (WHERE r_customer_sk_not_null), count(*) FILTER (WHERE NOT r_customer_sk_not_null) FROM combos_checked
  UNION ALL SELECT 'cotacao_valida', count(*) FILTER (WHERE r_cotacao_valida), count(*) FILTER (WHERE NOT r_cotacao_valida) FROM combos_checked)
