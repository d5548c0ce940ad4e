WITH ${sales}
SELECT min(brand) AS marca, sum(quantity)::BIGINT AS unidades_vendidas,
       sum(amount) AS total_ventas_cop
FROM sold_lines JOIN shop_product AS product ON product.id = product_id
GROUP BY lower(strip_accents(rtrim(brand, ' ')))
