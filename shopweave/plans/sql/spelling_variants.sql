WITH texts (column_name, spelling) AS (
    SELECT 'city', city FROM shop_address
    UNION ALL SELECT 'brand', brand FROM shop_product WHERE brand IS NOT NULL
    UNION ALL SELECT 'method', method FROM shop_payment
    UNION ALL SELECT 'shipping_method', shipping_method FROM shop_shipment
),
spellings AS (
    SELECT *, lower(strip_accents(rtrim(spelling, ' '))) AS key, count(*) AS row_count
    FROM texts
    GROUP BY ALL
)
SELECT column_name, spelling, row_count,
       first_value(spelling) OVER (PARTITION BY column_name, key ORDER BY row_count DESC, spelling)
           AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, key) > 1
