WITH ${sales},
placed AS (
    SELECT sold_lines.*, date_trunc('month', order_date)::DATE AS order_month, category_id,
           subcategory_id
    FROM sold_lines
    JOIN shop_product AS product ON product.id = product_id
    JOIN shop_subcategory AS shelf ON shelf.id = subcategory_id
    JOIN shop_category AS section ON section.id = category_id
)
SELECT CASE grouping(order_month, category_id, subcategory_id)
           WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'all'
       END AS level,
       order_month, category_id, subcategory_id,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(amount) AS revenue
FROM placed
GROUP BY ROLLUP (order_month, category_id, subcategory_id)
HAVING count(*) > 0
