SELECT CAST(row_number() OVER (ORDER BY total_transacoes DESC, cliente_id) AS BIGINT) AS position,
       cliente_id, total_transacoes, valor_total, comissao_total, transacoes_ultimos_30_dias,
       ranking_por_transacoes, classificacao_cliente
FROM gold ORDER BY total_transacoes DESC, cliente_id LIMIT 20
