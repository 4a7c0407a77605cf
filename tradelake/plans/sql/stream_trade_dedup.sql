, raw AS (
  SELECT 'transaction_btc' AS source_feed, transaction_id, data_hora, ativo AS asset_code, quantidade, tipo_operacao,
         cliente_id, timezone('UTC', importado_em) AS importado_em
  FROM transaction_btc
  UNION ALL
  SELECT 'transaction_commodities', transaction_id, data_hora, commodity_code, quantidade, tipo_operacao, cliente_id,
         timezone('UTC', importado_em)
  FROM transaction_commodities
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_feed, transaction_id ORDER BY importado_em) AS rk FROM raw)
SELECT source_feed, transaction_id, data_hora, asset_code, quantidade, tipo_operacao, cliente_id, importado_em
FROM ranked WHERE rk = 1
