SELECT transaction_id, cliente_id, asset_symbol, data_hora, timestamp_cotacao, preco_cotacao,
       list_filter([CASE WHEN NOT r_gross_value_positivo THEN 'gross_value_positivo' END,
                    CASE WHEN NOT r_fee_revenue_positivo THEN 'fee_revenue_positivo' END,
                    CASE WHEN NOT r_customer_sk_not_null THEN 'customer_sk_not_null' END,
                    CASE WHEN NOT r_cotacao_valida THEN 'cotacao_valida' END], lambda x: x IS NOT NULL) AS failed_rules
FROM combos_checked
WHERE NOT (r_gross_value_positivo AND r_fee_revenue_positivo AND r_customer_sk_not_null AND r_cotacao_valida)
