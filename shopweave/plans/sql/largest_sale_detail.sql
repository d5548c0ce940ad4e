WITH ${sales},
largest AS (
    SELECT id AS order_id, total FROM sales
    WHERE id IN (SELECT order_id FROM shop_order_item)
    ORDER BY total DESC, id
    LIMIT 1
)
SELECT sold_lines.id AS line_id, order_id, user_id, total AS order_total, name AS product_name,
       quantity, unit_price, amount::DECIMAL(38, 2) AS subtotal
FROM sold_lines
JOIN largest USING (order_id)
LEFT JOIN shop_product AS product ON product.id = product_id
