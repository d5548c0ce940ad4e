WITH shelves AS (
    SELECT id AS subcategory_id, name AS subcategoria
    FROM shop_subcategory
    WHERE category_id IN (
        SELECT id FROM shop_category WHERE lower(strip_accents(rtrim(name, ' '))) = 'electronica'
    )
)
SELECT name AS producto, brand AS marca, price AS precio, stock AS disponibilidad, subcategoria
FROM shop_product JOIN shelves USING (subcategory_id)
