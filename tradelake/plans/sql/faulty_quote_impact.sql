, judged AS (
  SELECT asset_symbol, horario_coleta, preco, median(preco) OVER (
           PARTITION BY asset_symbol ORDER BY horario_coleta
           RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND INTERVAL 12 HOURS FOLLOWING) AS middle
  FROM quotes
),
flagged AS (
  SELECT DISTINCT asset_symbol, horario_coleta, preco, preco > 1.5 * middle OR preco < middle / 1.5 AS faulty FROM judged
),
distorted AS (
  SELECT r.*, row_number() OVER () AS n
  FROM revenue r JOIN flagged f ON f.faulty AND f.asset_symbol = r.asset_symbol
    AND f.horario_coleta = r.timestamp_cotacao AND f.preco = r.preco_cotacao
),
sound AS (
  SELECT d.n, f.preco
  FROM distorted d JOIN flagged f ON NOT f.faulty AND f.asset_symbol = d.asset_symbol
    AND f.horario_coleta BETWEEN d.data_hora - INTERVAL 24 HOURS AND d.data_hora
  QUALIFY row_number() OVER (PARTITION BY d.n ORDER BY f.horario_coleta DESC, f.preco DESC) = 1
)
SELECT transaction_id, cliente_id, asset_symbol, data_hora, quantidade, timestamp_cotacao, preco_cotacao, fee_revenue,
       s.preco AS sound_preco, (quantidade * s.preco) * 0.0025 AS sound_fee
FROM distorted LEFT JOIN sound s USING (n)
