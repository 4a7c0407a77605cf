SELECT segmento, pais, asset_symbol,
       CAST(grouping(segmento) + grouping(pais) + grouping(asset_symbol) AS INTEGER) AS rolled_up,
       count(*) AS revenue_rows,
       CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS gross_value_total,
       CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total
FROM revenue GROUP BY CUBE (segmento, pais, asset_symbol)
