WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY order_id ORDER BY id) + 99) // 100 AS page_no
    FROM shop_order_item
    WHERE order_id IN (SELECT id FROM shop_orders)
)
SELECT order_id, page_no,
       to_json(list({'id': id::VARCHAR, 'product_id': product_id::VARCHAR,
                     'quantity': quantity::VARCHAR, 'unit_price': unit_price::VARCHAR}
                    ORDER BY id))::VARCHAR AS items
FROM paged
GROUP BY order_id, page_no
