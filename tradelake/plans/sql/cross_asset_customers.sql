SELECT cliente_id, list_sort(list(DISTINCT asset_symbol)) AS assets,
       CAST(count(DISTINCT asset_symbol) AS INTEGER) AS distinct_assets, count(*) AS revenue_rows
FROM revenue GROUP BY 1
