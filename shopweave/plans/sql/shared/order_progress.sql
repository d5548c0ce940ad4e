order_progress AS (
    SELECT *,
        id IN (SELECT order_id FROM shop_payment WHERE status = 'COMPLETED') AS is_paid,
        id IN (SELECT order_id FROM shop_bill) AS is_billed,
        id IN (SELECT order_id FROM shop_shipment
               WHERE status IN ('SHIPPED', 'IN_TRANSIT', 'DELIVERED')) AS is_sent,
        id IN (SELECT order_id FROM shop_shipment WHERE status = 'DELIVERED') AS has_arrived
    FROM shop_orders
)
