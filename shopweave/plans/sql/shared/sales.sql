sales AS (
    SELECT * FROM shop_orders WHERE status NOT IN ('CART', 'CANCELLED')
),
sold_lines AS (
    SELECT line.*, sales.user_id, sales.order_date,
           line.quantity * line.unit_price::DECIMAL(24, 2) AS amount
    FROM shop_order_item AS line
    JOIN sales ON sales.id = line.order_id
)
