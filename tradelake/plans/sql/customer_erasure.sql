-- Rows of each table in all, of customers whose account was opened before July 2022, and of the others.
, requested AS (
  SELECT DISTINCT upper(trim(customer_id, ' ')) AS id FROM customer_feed
  WHERE timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) < TIMESTAMP '2022-07-01' AND customer_id IS NOT NULL
), counted AS (
  SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(customer_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM customer_feed
  UNION ALL
  SELECT 'bronze' AS layer, 'transaction_btc' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(cliente_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM transaction_btc
  UNION ALL
  SELECT 'bronze' AS layer, 'transaction_commodities' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(cliente_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM transaction_commodities
  UNION ALL
  SELECT 'bronze' AS layer, 'quotation_btc' AS table_name, count(*) AS rows_before, 0 AS rows_erased FROM quotation_btc
  UNION ALL
  SELECT 'bronze' AS layer, 'quotation_yfinance' AS table_name, count(*) AS rows_before, 0 AS rows_erased FROM quotation_yfinance
  UNION ALL
  SELECT 'silver' AS layer, 'fact_transaction_assets' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(cliente_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM trades
  UNION ALL
  SELECT 'silver' AS layer, 'fact_quotation_assets' AS table_name, count(*) AS rows_before, 0 AS rows_erased FROM quotes
  UNION ALL
  SELECT 'silver' AS layer, 'dim_clientes' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(customer_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM customers
  UNION ALL
  SELECT 'silver' AS layer, 'fact_transaction_revenue' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(cliente_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM revenue
  UNION ALL
  SELECT 'gold' AS layer, 'mostvaluableclient' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(cliente_id, ' ')) IN (SELECT id FROM requested)) AS rows_erased FROM gold
)
SELECT layer, table_name, rows_before, rows_erased, rows_before - rows_erased AS rows_after FROM counted
