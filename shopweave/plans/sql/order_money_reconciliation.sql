SELECT *, lines_total = total AND paid = total AND billed = total AS balanced
FROM (
    SELECT o.id AS order_id, o.status, o.total,
        (SELECT coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0) FROM shop_order_item AS l
         WHERE l.order_id = o.id) AS lines_total,
        (SELECT coalesce(sum(amount), 0) FROM shop_payment AS p
         WHERE p.order_id = o.id AND p.status = 'COMPLETED') AS paid,
        (SELECT coalesce(sum(amount), 0) FROM shop_payment AS p
         WHERE p.order_id = o.id AND p.status = 'REFUNDED') AS refunded,
        (SELECT coalesce(sum(b.total), 0) FROM shop_bill AS b WHERE b.order_id = o.id) AS billed
    FROM shop_orders AS o
)
