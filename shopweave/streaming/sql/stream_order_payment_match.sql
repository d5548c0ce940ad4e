SELECT o.id AS order_id, p.id AS payment_id, amount,
       date_diff('second', order_date, paid_at) AS delay_seconds
FROM shop_orders AS o
LEFT JOIN shop_payment AS p
    ON p.order_id = o.id AND p.status = 'COMPLETED'
    AND paid_at BETWEEN order_date AND order_date + INTERVAL 24 HOUR
WHERE o.status <> 'CART'
