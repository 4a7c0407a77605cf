SELECT CAST(row_number() OVER (ORDER BY comissao_total DESC, cliente_id) AS BIGINT) AS position,
       cliente_id, comissao_total,
       comissao_total / (SELECT CAST(sum(CAST(comissao_total AS DECIMAL(38, 18))) AS DOUBLE) FROM gold) AS fee_share,
       valor_total, total_transacoes, classificacao_cliente
FROM gold ORDER BY comissao_total DESC, cliente_id LIMIT 50
