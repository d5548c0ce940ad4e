WITH ${buyers}
SELECT cliente AS name, email, total AS valor_carrito, order_date AS desde_cuando
FROM shop_orders JOIN order_buyers ON order_id = id
WHERE status = 'CART'
