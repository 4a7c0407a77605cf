SELECT * REPLACE (timezone('UTC', importado_em) AS importado_em), timezone('UTC', now()) AS ingested_at FROM transaction_btc
