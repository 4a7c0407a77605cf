, tried_trades AS (
  SELECT *, NOT (r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido)
            OR NOT EXISTS (SELECT 1 FROM customer_feed f WHERE f.customer_id = trades_checked.cliente_id) AS mended,
         translate(trim(cliente_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_id,
         translate(trim(tipo_operacao, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_side,
         translate(trim(commodity_code_original, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS new_code
  FROM trades_checked
),
all_trades AS (
  SELECT transaction_id, data_hora, data_hora_aproximada, quantidade, mended,
         CASE WHEN mended THEN new_id ELSE cliente_id END AS cliente_id,
         CASE WHEN mended THEN new_side ELSE tipo_operacao END AS tipo_operacao,
         CASE WHEN NOT mended OR source_feed = 'transaction_btc' THEN asset_symbol
              WHEN new_code IN ('GOLD', 'GC=F') THEN 'GOLD'
              WHEN new_code IN ('OIL', 'CL=F') THEN 'OIL'
              WHEN new_code IN ('SILVER', 'SI=F') THEN 'SILVER' END AS asset_symbol
  FROM tried_trades
),
all_customers AS (
  SELECT customer_id, false AS mended FROM customers
  UNION ALL
  SELECT customer_id, true FROM customers_checked
  WHERE NOT (r_segmento_valido AND r_pais_valido) AND customer_id IS NOT NULL
    AND strip_accents(lower(trim(segmento, ' '))) IN ('financeiro', 'industria', 'varejo', 'tecnologia')
    AND strip_accents(lower(trim(pais, ' '))) IN ('brasil', 'alemanha', 'estados unidos')
)
SELECT t.transaction_id, t.cliente_id, t.asset_symbol, t.data_hora, t.tipo_operacao, t.quantidade,
       q.preco AS preco_cotacao, q.horario_coleta AS timestamp_cotacao, t.quantidade * q.preco AS gross_value,
       (t.quantidade * q.preco) * 0.0025 AS fee_revenue,
       CASE WHEN t.mended AND c.mended THEN 'both' WHEN t.mended THEN 'trade' ELSE 'customer' END AS repaired
FROM all_trades t
JOIN quotes q ON q.asset_symbol = t.asset_symbol AND q.data_hora_aproximada = t.data_hora_aproximada
             AND q.horario_coleta <= t.data_hora
JOIN all_customers c ON c.customer_id = t.cliente_id
WHERE (t.mended OR c.mended) AND t.quantidade > 0 AND t.tipo_operacao IN ('COMPRA', 'VENDA')
  AND (t.quantidade * q.preco) * 0.0025 > 0
