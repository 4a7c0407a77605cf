, codes AS (
  SELECT 'transaction_btc' AS source_feed, ativo AS raw_code, 'BTC' AS feed_symbol, count(*) AS row_count FROM transaction_btc GROUP BY 2
  UNION ALL
  SELECT 'transaction_commodities', commodity_code,
         CASE upper(commodity_code) WHEN 'GOLD' THEN 'GOLD' WHEN 'OIL' THEN 'OIL' WHEN 'SILVER' THEN 'SILVER' ELSE 'UNKNOWN' END,
         count(*) FROM transaction_commodities GROUP BY 2
  UNION ALL
  SELECT 'quotation_btc', ativo, 'BTC', count(*) FROM quotation_btc GROUP BY 2
  UNION ALL
  SELECT 'quotation_yfinance', ativo,
         CASE upper(ativo) WHEN 'GC=F' THEN 'GOLD' WHEN 'CL=F' THEN 'OIL' WHEN 'SI=F' THEN 'SILVER' ELSE 'UNKNOWN' END,
         count(*) FROM quotation_yfinance GROUP BY 2
),
d AS (
  SELECT *, CASE upper(raw_code)
              WHEN 'BTC' THEN 'BTC' WHEN 'BTC-USD' THEN 'BTC' WHEN 'GOLD' THEN 'GOLD' WHEN 'GC=F' THEN 'GOLD'
              WHEN 'OIL' THEN 'OIL' WHEN 'CL=F' THEN 'OIL' WHEN 'SILVER' THEN 'SILVER' WHEN 'SI=F' THEN 'SILVER'
              ELSE 'UNKNOWN' END AS documented_symbol
  FROM codes
)
SELECT source_feed, raw_code, feed_symbol, documented_symbol, feed_symbol = documented_symbol AS agree, row_count FROM d
