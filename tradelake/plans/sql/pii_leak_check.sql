, docs AS (SELECT DISTINCT documento FROM customer_feed WHERE documento IS NOT NULL AND documento <> ''),
cells AS (
  SELECT 'fact_transaction_assets' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'tipo_operacao' AS column_name, CAST(tipo_operacao AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'moeda' AS column_name, CAST(moeda AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'cliente_id' AS column_name, CAST(cliente_id AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'canal' AS column_name, CAST(canal AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'mercado' AS column_name, CAST(mercado AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'asset_symbol' AS column_name, CAST(asset_symbol AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'unidade' AS column_name, CAST(unidade AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'commodity_code_original' AS column_name, CAST(commodity_code_original AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'ativo_original' AS column_name, CAST(ativo_original AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_transaction_assets' AS table_name, 'arquivo_origem' AS column_name, CAST(arquivo_origem AS VARCHAR) AS value FROM trades
  UNION ALL
  SELECT 'fact_quotation_assets' AS table_name, 'moeda' AS column_name, CAST(moeda AS VARCHAR) AS value FROM quotes
  UNION ALL
  SELECT 'fact_quotation_assets' AS table_name, 'asset_symbol' AS column_name, CAST(asset_symbol AS VARCHAR) AS value FROM quotes
  UNION ALL
  SELECT 'fact_quotation_assets' AS table_name, 'ativo_original' AS column_name, CAST(ativo_original AS VARCHAR) AS value FROM quotes
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'customer_name' AS column_name, CAST(customer_name AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'documento_hash' AS column_name, CAST(documento_hash AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'segmento' AS column_name, CAST(segmento AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'pais' AS column_name, CAST(pais AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'estado' AS column_name, CAST(estado AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'dim_clientes' AS table_name, 'cidade' AS column_name, CAST(cidade AS VARCHAR) AS value FROM customers
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'cliente_id' AS column_name, CAST(cliente_id AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'asset_symbol' AS column_name, CAST(asset_symbol AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'tipo_operacao' AS column_name, CAST(tipo_operacao AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'moeda' AS column_name, CAST(moeda AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'canal' AS column_name, CAST(canal AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'fact_transaction_revenue' AS table_name, 'mercado' AS column_name, CAST(mercado AS VARCHAR) AS value FROM revenue
  UNION ALL
  SELECT 'mostvaluableclient' AS table_name, 'cliente_id' AS column_name, CAST(cliente_id AS VARCHAR) AS value FROM gold
  UNION ALL
  SELECT 'mostvaluableclient' AS table_name, 'classificacao_cliente' AS column_name, CAST(classificacao_cliente AS VARCHAR) AS value FROM gold
)
SELECT table_name, column_name,
       count(*) FILTER (WHERE value IN (SELECT documento FROM docs)) AS clear_matches,
       count(*) FILTER (WHERE regexp_full_match(value, '([0-9]{14}|[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2})')) AS shaped_values
FROM cells GROUP BY 1, 2
