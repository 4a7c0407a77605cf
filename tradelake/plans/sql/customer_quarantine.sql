SELECT customer_id, customer_name, documento_hash, segmento, pais, estado,
       list_filter([CASE WHEN NOT r_customer_id_not_null THEN 'customer_id_not_null' END,
                    CASE WHEN NOT r_segmento_valido THEN 'segmento_valido' END,
                    CASE WHEN NOT r_pais_valido THEN 'pais_valido' END], lambda x: x IS NOT NULL) AS failed_rules
FROM customers_checked
WHERE NOT (r_customer_id_not_null AND r_segmento_valido AND r_pais_valido)
