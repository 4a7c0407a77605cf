, v AS (
  SELECT asset_symbol, CAST(data_hora AS DATE) AS trade_date,
         CAST(sum(CAST(quantidade AS DECIMAL(38, 18))) AS DOUBLE) AS quantity_total,
         CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS value_total,
         min(preco_cotacao) AS min_price, max(preco_cotacao) AS max_price
  FROM revenue GROUP BY 1, 2
)
SELECT asset_symbol, trade_date, quantity_total, value_total, value_total / quantity_total AS vwap,
       min_price, max_price
FROM v
