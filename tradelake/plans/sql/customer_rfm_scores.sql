, base AS (
  SELECT cliente_id,
         CAST(floor(datediff('microsecond', ultima_transacao, (SELECT latest FROM anchor)) / 86400000000) AS BIGINT) AS recency_days,
         total_transacoes AS frequency, comissao_total AS monetary
  FROM gold
),
s AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS sr,
         rank() OVER (ORDER BY frequency) - 1 AS sf,
         rank() OVER (ORDER BY monetary) - 1 AS sm,
         count(*) OVER () AS n
  FROM base
)
SELECT cliente_id, recency_days, frequency, monetary,
       CAST(1 + (5 * sr) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * sf) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * sm) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * sr) // n AS VARCHAR) || CAST(1 + (5 * sf) // n AS VARCHAR) || CAST(1 + (5 * sm) // n AS VARCHAR) AS rfm_code
FROM s
