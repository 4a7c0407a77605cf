, delivered AS (
  SELECT DISTINCT ON (source_feed, transaction_id, importado_em) *,
         r_quantidade_positiva AND r_data_hora_not_null AND r_tipo_operacao_valido AND r_asset_symbol_valido
           AND coalesce(cliente_id IN (SELECT customer_id FROM customers), false) AS earns
  FROM trades_checked
),
prices AS (
  SELECT d.source_feed, d.transaction_id, d.importado_em, q.preco
  FROM delivered d JOIN quotes q ON q.asset_symbol = d.asset_symbol
    AND q.data_hora_aproximada = d.data_hora_aproximada AND q.horario_coleta <= d.data_hora
  QUALIFY row_number() OVER (PARTITION BY d.source_feed, d.transaction_id, d.importado_em
                             ORDER BY q.horario_coleta DESC, q.preco DESC) = 1
),
versions AS (
  SELECT source_feed, transaction_id, importado_em, data_hora, cliente_id, asset_symbol,
         CASE WHEN earns THEN coalesce((quantidade * preco) * 0.0025, 0) ELSE 0 END AS fee
  FROM delivered LEFT JOIN prices USING (source_feed, transaction_id, importado_em)
),
steps AS (
  SELECT *, lag(data_hora) OVER w AS old_time, lag(cliente_id) OVER w AS old_customer,
         lag(asset_symbol) OVER w AS old_asset, coalesce(lag(fee) OVER w, 0) AS old_fee
  FROM versions WINDOW w AS (PARTITION BY source_feed, transaction_id ORDER BY importado_em)
),
changes AS (
  SELECT * FROM steps
  WHERE (data_hora, fee) IS DISTINCT FROM (old_time, old_fee) OR cliente_id IS DISTINCT FROM old_customer
     OR asset_symbol IS DISTINCT FROM old_asset
)
SELECT source_feed, transaction_id, importado_em AS booked_at, 'booking' AS entry, cliente_id, asset_symbol,
       CAST(date_trunc('month', data_hora) AS DATE) AS fee_month, fee
FROM changes WHERE fee <> 0
UNION ALL
SELECT source_feed, transaction_id, importado_em, 'reversal', old_customer, old_asset,
       CAST(date_trunc('month', old_time) AS DATE), -old_fee
FROM changes WHERE old_fee <> 0
