, u AS (
  SELECT asset_symbol, unidade, count(*) AS trade_rows,
         CAST(sum(CAST(quantidade AS DECIMAL(38, 18))) AS DOUBLE) AS quantity_total
  FROM trades WHERE source_feed = 'transaction_commodities' GROUP BY 1, 2
)
SELECT asset_symbol, unidade,
       CASE asset_symbol WHEN 'GOLD' THEN 'oz' WHEN 'SILVER' THEN 'oz' WHEN 'OIL' THEN 'bbl' END AS expected_unit,
       coalesce(unidade = CASE asset_symbol WHEN 'GOLD' THEN 'oz' WHEN 'SILVER' THEN 'oz' WHEN 'OIL' THEN 'bbl' END, false) AS consistent,
       trade_rows, quantity_total
FROM u
