WITH ${sales}
SELECT subcategory_id,
       row_number() OVER (PARTITION BY subcategory_id ORDER BY sum(amount) DESC, product_id)::INT
           AS sales_rank,
       product_id, name, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM sold_lines JOIN shop_product AS product ON product.id = product_id
GROUP BY subcategory_id, product_id, name
QUALIFY sales_rank <= 3
