SELECT c.customer_id, c.customer_name, c.pais, c.estado,
       EXISTS (SELECT 1 FROM state_codes s WHERE s.pais = c.pais AND s.estado = c.estado) AS estado_valido
FROM customers c
