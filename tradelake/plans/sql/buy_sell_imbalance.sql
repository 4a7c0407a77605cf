, b AS (
  SELECT asset_symbol, CAST(data_hora AS DATE) AS trade_date,
         CAST(sum(CAST(CASE WHEN tipo_operacao = 'COMPRA' THEN quantidade ELSE 0 END AS DECIMAL(38, 18))) AS DOUBLE) AS buy_qty,
         CAST(sum(CAST(CASE WHEN tipo_operacao = 'VENDA' THEN quantidade ELSE 0 END AS DECIMAL(38, 18))) AS DOUBLE) AS sell_qty,
         count(*) AS trade_rows
  FROM trades GROUP BY 1, 2
)
SELECT asset_symbol, trade_date, buy_qty, sell_qty, (buy_qty - sell_qty) / (buy_qty + sell_qty) AS imbalance, trade_rows
FROM b
