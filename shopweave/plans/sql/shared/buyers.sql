order_buyers AS (
    SELECT sale.id AS order_id, sale.address_id, buyer.name AS cliente, buyer.email
    FROM shop_orders AS sale
    JOIN shop_users AS buyer ON buyer.id = sale.user_id
)
