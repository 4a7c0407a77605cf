SELECT customer_sk, customer_id, customer_name, documento_hash, segmento, pais, estado, cidade, created_at,
       timezone('UTC', now()) AS processed_at
FROM customers
