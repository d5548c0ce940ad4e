WITH ${order_progress}
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS started,
       count(*) FILTER (status <> 'CART') AS checked_out,
       count(*) FILTER (status <> 'CART' AND is_paid) AS paid,
       count(*) FILTER (status <> 'CART' AND is_paid AND has_arrived) AS delivered,
       coalesce(sum(total) FILTER (status = 'CART'), 0) AS cart_value
FROM order_progress
GROUP BY order_month
