SELECT min(method) AS metodo_pago, count(*) AS uso, sum(amount) AS total_recaudado
FROM shop_payment
WHERE status = 'COMPLETED'
GROUP BY lower(strip_accents(rtrim(method, ' ')))
