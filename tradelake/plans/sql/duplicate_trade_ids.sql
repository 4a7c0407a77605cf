, raw AS (
  SELECT 'transaction_btc' AS source_feed, transaction_id, data_hora, ativo AS asset_code, quantidade, tipo_operacao,
         CAST(NULL AS VARCHAR) AS unidade, moeda, cliente_id, canal, mercado, arquivo_origem, importado_em
  FROM transaction_btc
  UNION ALL
  SELECT 'transaction_commodities', transaction_id, data_hora, commodity_code, quantidade, tipo_operacao, unidade,
         moeda, cliente_id, canal, mercado, arquivo_origem, importado_em
  FROM transaction_commodities
),
v AS (SELECT *, count(*) AS copies FROM raw GROUP BY ALL)
SELECT source_feed, transaction_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_versions,
       timezone('UTC', min(importado_em)) AS first_importado_em, timezone('UTC', max(importado_em)) AS last_importado_em,
       count(*) > 1 AS differs
FROM v GROUP BY 1, 2 HAVING sum(copies) > 1
