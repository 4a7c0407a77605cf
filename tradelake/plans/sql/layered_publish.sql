-- One row per published table with its description and row count.
SELECT 'bronze' AS layer, 'customers' AS table_name, 'Raw customer feed as delivered, stamped with its ingestion time.' AS comment, (SELECT count(*) FROM customer_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'transaction_btc' AS table_name, 'Raw Bitcoin trade feed as delivered, stamped with its ingestion time.' AS comment, (SELECT count(*) FROM transaction_btc) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'transaction_commodities' AS table_name, 'Raw commodity trade feed as delivered, stamped with its ingestion time.' AS comment, (SELECT count(*) FROM transaction_commodities) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'quotation_btc' AS table_name, 'Raw Bitcoin quote feed as delivered, stamped with its ingestion time.' AS comment, (SELECT count(*) FROM quotation_btc) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'quotation_yfinance' AS table_name, 'Raw commodity futures quote feed as delivered, stamped with its ingestion time.' AS comment, (SELECT count(*) FROM quotation_yfinance) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'fact_transaction_assets' AS table_name, 'Validated trades of both feeds with a standard asset symbol and hour bucket.' AS comment, (SELECT count(*) FROM trades) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'fact_quotation_assets' AS table_name, 'Validated hourly quotes of both feeds with a standard asset symbol.' AS comment, (SELECT count(*) FROM quotes) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'dim_clientes' AS table_name, 'Validated customer dimension with a surrogate key and a hashed tax id.' AS comment, (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'fact_transaction_revenue' AS table_name, 'Trades priced with every earlier quote of their hour, with value and fee.' AS comment, (SELECT count(*) FROM revenue) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'mostvaluableclient' AS table_name, 'Customers summarised, ranked by trade count and labelled Top 1/2/3 or Outros.' AS comment, (SELECT count(*) FROM gold) AS row_count
