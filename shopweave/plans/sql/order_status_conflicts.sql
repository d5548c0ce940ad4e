WITH ${order_progress},
conflicts AS (
    SELECT *, 'delivered_without_delivery' AS conflict FROM order_progress
    WHERE status = 'DELIVERED' AND NOT has_arrived
    UNION ALL SELECT *, 'delivered_unpaid' FROM order_progress
    WHERE status = 'DELIVERED' AND NOT is_paid
    UNION ALL SELECT *, 'unbilled' FROM order_progress
    WHERE status IN ('CONFIRMED', 'SHIPPED', 'DELIVERED') AND NOT is_billed
    UNION ALL SELECT *, 'cancelled_but_paid' FROM order_progress
    WHERE status = 'CANCELLED' AND is_paid
    UNION ALL SELECT *, 'cancelled_but_shipped' FROM order_progress
    WHERE status = 'CANCELLED' AND is_sent
)
SELECT id AS order_id, conflict, status, total FROM conflicts
