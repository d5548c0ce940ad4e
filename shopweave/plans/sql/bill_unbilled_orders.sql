SELECT (SELECT coalesce(max(id), 0) FROM shop_bill) + row_number() OVER (ORDER BY o.id) AS id,
       o.id AS order_id, 'LATE-' || o.id AS reference, total
FROM shop_orders AS o
WHERE status IN ('CONFIRMED', 'SHIPPED', 'DELIVERED')
    AND o.id NOT IN (SELECT order_id FROM shop_bill)
