SELECT id, stock, p.active AND stock <> 0 AS active, p.active AND stock = 0 AS touched
FROM shop_product AS p
