, m AS (
  SELECT CAST(date_trunc('month', data_hora) AS DATE) AS month, cliente_id, count(*) AS total_transacoes,
         CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS comissao_total
  FROM revenue GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_transacoes DESC) AS BIGINT) AS ranking_por_transacoes FROM m)
SELECT month, cliente_id, total_transacoes, comissao_total, ranking_por_transacoes,
       CASE WHEN ranking_por_transacoes <= 3 THEN 'Top ' || CAST(ranking_por_transacoes AS VARCHAR) ELSE 'Outros' END AS classificacao_cliente
FROM r
