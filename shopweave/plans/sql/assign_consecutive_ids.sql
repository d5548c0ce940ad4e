SELECT id AS old_id, order_id, row_number() OVER (ORDER BY order_id, id) AS new_id
FROM shop_order_item
