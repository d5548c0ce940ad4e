WITH abandoned AS (
    SELECT id FROM shop_orders
    WHERE status = 'CART' AND order_date::DATE < (SELECT max(order_date)::DATE - 90 FROM shop_orders)
    EXCEPT SELECT order_id FROM shop_payment
    EXCEPT SELECT order_id FROM shop_shipment
    EXCEPT SELECT order_id FROM shop_bill
)
SELECT 'orders' AS table_name, id FROM abandoned
UNION ALL SELECT 'order_item', id FROM shop_order_item WHERE order_id IN (FROM abandoned)
