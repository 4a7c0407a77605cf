SELECT *, timezone('UTC', now()) AS calculated_at
FROM gold
ORDER BY total_transacoes DESC, cliente_id
