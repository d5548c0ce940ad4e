SELECT id, order_id, quantity, unit_price,
       try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(12, 2)) AS subtotal
FROM shop_order_item
