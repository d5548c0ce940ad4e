WITH ${sales}
SELECT product_id, price, count(*) AS line_count,
       count(*) FILTER (unit_price <> price) AS differing_lines,
       min(unit_price) AS min_paid, max(unit_price) AS max_paid,
       sum(quantity * price::DECIMAL(24, 2) - amount) AS repricing_gap
FROM sold_lines JOIN shop_product AS product ON product.id = product_id
GROUP BY product_id, price
