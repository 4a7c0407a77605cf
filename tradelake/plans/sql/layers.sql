-- Silver and gold layers over the landing tables, for DuckDB; every report query below is
-- written on top of these common table expressions.
WITH
params AS (
  SELECT TIMESTAMP '2025-01-01 00:00:00' AS as_of, 0.0025 AS fee_rate, 30 AS recent_days
),
trades_all AS (
  SELECT 'transaction_btc' AS source_feed, transaction_id,
         timezone('UTC', TRY_CAST(data_hora AS TIMESTAMPTZ)) AS data_hora,
         date_trunc('hour', timezone('UTC', TRY_CAST(data_hora AS TIMESTAMPTZ))) AS data_hora_aproximada,
         quantidade, tipo_operacao, moeda, cliente_id, canal, mercado,
         'BTC' AS asset_symbol,
         CAST(NULL AS VARCHAR) AS unidade, CAST(NULL AS VARCHAR) AS commodity_code_original,
         ativo AS ativo_original, arquivo_origem, timezone('UTC', importado_em) AS importado_em,
         data_hora AS data_hora_text, ativo AS asset_code
  FROM transaction_btc
  UNION ALL
  SELECT 'transaction_commodities', transaction_id,
         timezone('UTC', TRY_CAST(data_hora AS TIMESTAMPTZ)),
         date_trunc('hour', timezone('UTC', TRY_CAST(data_hora AS TIMESTAMPTZ))),
         quantidade, tipo_operacao, moeda, cliente_id, canal, mercado,
         CASE WHEN upper(commodity_code) = 'GOLD' THEN 'GOLD'
              WHEN upper(commodity_code) = 'OIL' THEN 'OIL'
              WHEN upper(commodity_code) = 'SILVER' THEN 'SILVER'
              ELSE 'UNKNOWN' END,
         unidade, commodity_code, CAST(NULL AS VARCHAR), arquivo_origem, timezone('UTC', importado_em),
         data_hora, commodity_code
  FROM transaction_commodities
),
trades_checked AS (
  SELECT *,
         coalesce(quantidade > 0, false) AS r_quantidade_positiva,
         data_hora IS NOT NULL AS r_data_hora_not_null,
         coalesce(tipo_operacao IN ('COMPRA', 'VENDA'), false) AS r_tipo_operacao_valido,
         coalesce(asset_symbol IN ('BTC', 'GOLD', 'OIL', 'SILVER'), false) AS r_asset_symbol_valido
  FROM trades_all
),
trades AS (
  SELECT * FROM trades_checked
  WHERE r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido
),
quotes_all AS (
  SELECT 'quotation_btc' AS source_feed,
         timezone('UTC', TRY_CAST(horario_coleta AS TIMESTAMPTZ)) AS horario_coleta,
         date_trunc('hour', timezone('UTC', TRY_CAST(horario_coleta AS TIMESTAMPTZ))) AS data_hora_aproximada,
         preco, moeda, 'BTC' AS asset_symbol, ativo AS ativo_original, horario_coleta AS horario_coleta_text
  FROM quotation_btc
  UNION ALL
  SELECT 'quotation_yfinance',
         timezone('UTC', TRY_CAST(horario_coleta AS TIMESTAMPTZ)),
         date_trunc('hour', timezone('UTC', TRY_CAST(horario_coleta AS TIMESTAMPTZ))),
         preco, moeda,
         CASE WHEN upper(ativo) = 'GC=F' THEN 'GOLD'
              WHEN upper(ativo) = 'CL=F' THEN 'OIL'
              WHEN upper(ativo) = 'SI=F' THEN 'SILVER'
              ELSE 'UNKNOWN' END,
         ativo, horario_coleta
  FROM quotation_yfinance
),
quotes_checked AS (
  SELECT *,
         coalesce(preco > 0, false) AS r_preco_positivo,
         coalesce(horario_coleta <= (SELECT as_of FROM params), false) AS r_horario_coleta_valido,
         coalesce(ativo_original IS NOT NULL AND ativo_original <> '', false) AS r_ativo_not_null,
         coalesce(moeda = 'USD', false) AS r_moeda_usd
  FROM quotes_all
),
quotes AS (
  SELECT * FROM quotes_checked
  WHERE r_preco_positivo AND r_horario_coleta_valido AND r_ativo_not_null AND r_moeda_usd
),
customers_checked AS (
  SELECT ('0x' || substr(sha256(customer_id), 1, 15))::BIGINT AS customer_sk,
         customer_id, customer_name, sha256(documento) AS documento_hash, segmento, pais, estado, cidade,
         timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS created_at,
         customer_id IS NOT NULL AS r_customer_id_not_null,
         coalesce(segmento IN ('Financeiro', 'Indústria', 'Varejo', 'Tecnologia'), false) AS r_segmento_valido,
         coalesce(pais IN ('Brasil', 'Alemanha', 'Estados Unidos'), false) AS r_pais_valido
  FROM customer_feed
),
customers AS (
  SELECT * FROM customers_checked WHERE r_customer_id_not_null AND r_segmento_valido AND r_pais_valido
),
combos AS (
  SELECT c.customer_sk, t.cliente_id, t.transaction_id, t.data_hora, t.data_hora_aproximada,
         t.asset_symbol, t.quantidade, t.tipo_operacao, t.moeda, t.canal, t.mercado,
         q.preco AS preco_cotacao, q.horario_coleta AS timestamp_cotacao,
         t.quantidade * q.preco AS gross_value,
         CASE WHEN t.tipo_operacao = 'VENDA' THEN t.quantidade * q.preco
              WHEN t.tipo_operacao = 'COMPRA' THEN -(t.quantidade * q.preco)
              ELSE 0 END AS gross_value_sinal,
         (t.quantidade * q.preco) * 0.0025 AS fee_revenue,
         c.segmento, c.pais, c.estado
  FROM trades t
  JOIN quotes q ON t.data_hora_aproximada = q.data_hora_aproximada AND t.asset_symbol = q.asset_symbol
  JOIN customers c ON t.cliente_id = c.customer_id
),
combos_checked AS (
  SELECT *,
         coalesce(gross_value > 0, false) AS r_gross_value_positivo,
         coalesce(fee_revenue > 0, false) AS r_fee_revenue_positivo,
         customer_sk IS NOT NULL AS r_customer_sk_not_null,
         coalesce(preco_cotacao > 0 AND timestamp_cotacao <= data_hora, false) AS r_cotacao_valida
  FROM combos
),
revenue AS (
  SELECT * FROM combos_checked
  WHERE r_gross_value_positivo AND r_fee_revenue_positivo AND r_customer_sk_not_null AND r_cotacao_valida
),
anchor AS (
  SELECT max(data_hora) AS latest FROM revenue
),
summary AS (
  SELECT customer_sk, cliente_id,
         count(*) AS total_transacoes,
         CAST(sum(CAST(gross_value AS DECIMAL(38, 18))) AS DOUBLE) AS valor_total,
         min(data_hora) AS primeira_transacao,
         max(data_hora) AS ultima_transacao,
         count(*) FILTER (WHERE data_hora >= (SELECT latest FROM anchor) - INTERVAL 30 DAYS) AS transacoes_ultimos_30_dias,
         CAST(sum(CAST(fee_revenue AS DECIMAL(38, 18))) AS DOUBLE) AS comissao_total
  FROM revenue
  GROUP BY customer_sk, cliente_id
),
gold AS (
  SELECT customer_sk, cliente_id, total_transacoes, valor_total,
         valor_total / total_transacoes AS ticket_medio,
         primeira_transacao, ultima_transacao, transacoes_ultimos_30_dias, comissao_total,
         CAST(rank() OVER (ORDER BY total_transacoes DESC) AS BIGINT) AS ranking_por_transacoes,
         CASE WHEN rank() OVER (ORDER BY total_transacoes DESC) <= 3
              THEN 'Top ' || CAST(rank() OVER (ORDER BY total_transacoes DESC) AS VARCHAR)
              ELSE 'Outros' END AS classificacao_cliente
  FROM summary
)
