SELECT t.asset_symbol, t.data_hora_aproximada, t.cliente_id, t.transaction_id, t.data_hora, t.quantidade,
       t.tipo_operacao, t.moeda, t.canal, t.mercado, q.preco AS preco_cotacao, q.horario_coleta AS timestamp_cotacao,
       t.quantidade * q.preco AS gross_value, (t.quantidade * q.preco) * 0.0025 AS fee_revenue
FROM trades t JOIN quotes q ON t.asset_symbol = q.asset_symbol AND t.data_hora_aproximada = q.data_hora_aproximada
WHERE q.horario_coleta <= t.data_hora
