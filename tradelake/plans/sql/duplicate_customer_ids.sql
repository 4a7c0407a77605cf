, v AS (SELECT *, count(*) AS copies FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_versions,
       CAST(sum(CASE WHEN segmento IN ('Financeiro', 'Indústria', 'Varejo', 'Tecnologia')
                      AND pais IN ('Brasil', 'Alemanha', 'Estados Unidos') THEN copies ELSE 0 END) AS BIGINT) AS valid_rows
FROM v GROUP BY 1 HAVING sum(copies) > 1
