WITH ${sales}
SELECT date_trunc('month', order_date)::DATE AS order_month, min(brand) AS brand,
       sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM sold_lines JOIN shop_product AS product ON product.id = product_id
GROUP BY order_month, lower(strip_accents(rtrim(product.brand, ' ')))
