, unified_all AS (
  SELECT t.* REPLACE (
           CASE upper(coalesce(ativo_original, commodity_code_original))
             WHEN 'BTC' THEN 'BTC' WHEN 'BTC-USD' THEN 'BTC'
             WHEN 'GOLD' THEN 'GOLD' WHEN 'GC=F' THEN 'GOLD'
             WHEN 'OIL' THEN 'OIL' WHEN 'CL=F' THEN 'OIL'
             WHEN 'SILVER' THEN 'SILVER' WHEN 'SI=F' THEN 'SILVER'
             ELSE 'UNKNOWN' END AS asset_symbol)
  FROM trades_checked t
)
SELECT transaction_id, data_hora, data_hora_aproximada, quantidade, tipo_operacao, moeda, cliente_id,
       canal, mercado, asset_symbol, unidade, commodity_code_original, ativo_original, arquivo_origem,
       importado_em, timezone('UTC', now()) AS processed_at
FROM unified_all
WHERE r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido
  AND asset_symbol IN ('BTC', 'GOLD', 'OIL', 'SILVER')
