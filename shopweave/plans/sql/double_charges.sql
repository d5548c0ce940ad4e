SELECT id AS payment_id, lag(id) OVER charges AS previous_id, order_id, amount,
       date_diff('second', lag(created_at) OVER charges, created_at) AS gap_seconds
FROM shop_payment
WHERE status = 'COMPLETED'
WINDOW charges AS (
    PARTITION BY order_id, amount, lower(strip_accents(rtrim(method, ' '))) ORDER BY created_at, id
)
QUALIFY gap_seconds <= 600
