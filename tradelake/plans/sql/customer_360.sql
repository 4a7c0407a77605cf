, dims AS (
  SELECT customer_id, count(*) AS customer_rows, list_sort(list(DISTINCT segmento)) AS segmentos,
         list_sort(list(DISTINCT pais)) AS paises
  FROM customers GROUP BY 1
),
fav AS (
  SELECT cliente_id, arg_min(asset_symbol, (-n, asset_symbol)) AS favourite_asset
  FROM (SELECT cliente_id, asset_symbol, count(*) AS n FROM revenue GROUP BY 1, 2) GROUP BY 1
)
SELECT d.customer_id, d.customer_rows, d.segmentos, d.paises,
       coalesce(g.total_transacoes, 0) AS total_transacoes, coalesce(g.comissao_total, 0.0) AS comissao_total,
       g.classificacao_cliente, g.ultima_transacao, f.favourite_asset
FROM dims d LEFT JOIN gold g ON d.customer_id = g.cliente_id LEFT JOIN fav f ON d.customer_id = f.cliente_id
