WITH ${sales}
SELECT u.id AS user_id, count(s.id) AS sale_count, coalesce(sum(total), 0) AS spent,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       coalesce(array_to_string(list(s.id ORDER BY order_date DESC, s.id DESC)[:5], ','), '')
           AS recent_order_ids
FROM shop_users AS u LEFT JOIN sales AS s ON s.user_id = u.id
GROUP BY u.id
