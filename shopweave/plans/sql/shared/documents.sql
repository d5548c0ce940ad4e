text_users AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (active::INT AS active) FROM shop_users)
),
text_address AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (is_default::INT AS is_default) FROM shop_address)
),
text_category AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (active::INT AS active) FROM shop_category)
),
text_subcategory AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (active::INT AS active) FROM shop_subcategory)
),
products AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (active::INT AS active) FROM shop_product)
),
text_orders AS (SELECT COLUMNS(*)::VARCHAR FROM shop_orders),
text_lines AS (SELECT COLUMNS(*)::VARCHAR FROM shop_order_item),
text_payment AS (SELECT COLUMNS(*)::VARCHAR FROM shop_payment),
text_bill AS (SELECT COLUMNS(*)::VARCHAR FROM shop_bill),
text_shipment AS (SELECT COLUMNS(*)::VARCHAR FROM shop_shipment),
categories AS (
    SELECT c.*, coalesce((
        SELECT list(struct_pack(s.id, s.name, s.description, s.active, s.created_at)
                    ORDER BY s.id::BIGINT)
        FROM text_subcategory AS s WHERE s.category_id = c.id
    ), []) AS subcategories
    FROM text_category AS c
),
users AS (
    SELECT u.*, coalesce((
        SELECT list(struct_pack(a.id, a.street, a.number, a.city, a.postal_code, a.is_default,
                                a.created_at) ORDER BY a.id::BIGINT)
        FROM text_address AS a WHERE a.user_id = u.id
    ), []) AS addresses
    FROM text_users AS u
),
nested_orders AS (
    SELECT o.* EXCLUDE (address_id),
        (SELECT a FROM text_address AS a WHERE a.id = o.address_id) AS shipping_address,
        coalesce((
            SELECT list(struct_pack(l.id, l.product_id, l.quantity, l.unit_price)
                        ORDER BY l.id::BIGINT)
            FROM text_lines AS l WHERE l.order_id = o.id
        ), []) AS items,
        (SELECT arg_max(p, p.id::BIGINT) FROM text_payment AS p WHERE p.order_id = o.id) AS payment,
        (SELECT arg_max(b, b.id::BIGINT) FROM text_bill AS b WHERE b.order_id = o.id) AS bill,
        (SELECT arg_max(s, s.id::BIGINT) FROM text_shipment AS s WHERE s.order_id = o.id)
            AS shipment
    FROM text_orders AS o
),
all_documents (collection, id, document) AS (
    SELECT 'categories', id::BIGINT, to_json(d)::VARCHAR FROM categories AS d
    UNION ALL SELECT 'users', id::BIGINT, to_json(d)::VARCHAR FROM users AS d
    UNION ALL SELECT 'orders', id::BIGINT, to_json(d)::VARCHAR FROM nested_orders AS d
    UNION ALL SELECT 'products', id::BIGINT, to_json(d)::VARCHAR FROM products AS d
)
