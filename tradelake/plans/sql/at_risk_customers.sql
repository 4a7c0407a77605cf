SELECT CAST(row_number() OVER (ORDER BY total_transacoes ASC, cliente_id) AS BIGINT) AS position,
       cliente_id, total_transacoes, valor_total, comissao_total, transacoes_ultimos_30_dias, ultima_transacao
FROM gold ORDER BY total_transacoes ASC, cliente_id LIMIT 50
