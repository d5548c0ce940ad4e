WITH ${sales},
recent AS (
    SELECT * FROM sold_lines
    WHERE order_date::DATE > (SELECT max(order_date)::DATE - 90 FROM sales)
)
SELECT p.id AS product_id, stock, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       CASE WHEN sum(quantity) > 0 THEN greatest(stock, 0)::DOUBLE * 90 / sum(quantity) END
           AS cover_days
FROM shop_product AS p LEFT JOIN recent ON recent.product_id = p.id
WHERE stock < 25
GROUP BY p.id, stock
