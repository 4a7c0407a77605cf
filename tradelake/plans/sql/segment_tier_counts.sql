SELECT classificacao_cliente, count(*) AS customers, CAST(sum(total_transacoes) AS BIGINT) AS transactions,
       CAST(sum(CAST(comissao_total AS DECIMAL(38, 18))) AS DOUBLE) AS fee_total,
       CAST(sum(CAST(comissao_total AS DECIMAL(38, 18))) AS DOUBLE)
         / (SELECT CAST(sum(CAST(comissao_total AS DECIMAL(38, 18))) AS DOUBLE) FROM gold) AS fee_share
FROM gold GROUP BY 1
