WITH names AS (SELECT id AS product_id, name AS articulo FROM shop_product)
SELECT order_id AS factura_nro, articulo, quantity AS cant, unit_price AS precio_unit,
       try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(12, 2)) AS total_item
FROM shop_order_item JOIN names USING (product_id)
WHERE order_id = 1 AND order_id IN (SELECT id FROM shop_orders)
