WITH ${buyers},
destinations AS (SELECT id AS address_id, city AS ciudad_destino FROM shop_address)
SELECT reference AS nro_factura, cliente, ciudad_destino, total AS valor_total
FROM shop_bill JOIN order_buyers USING (order_id) JOIN destinations USING (address_id)
