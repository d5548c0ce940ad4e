row_ids (table_name, id) AS (
    SELECT 'users', id FROM shop_users
    UNION ALL SELECT 'address', id FROM shop_address
    UNION ALL SELECT 'category', id FROM shop_category
    UNION ALL SELECT 'subcategory', id FROM shop_subcategory
    UNION ALL SELECT 'product', id FROM shop_product
    UNION ALL SELECT 'orders', id FROM shop_orders
    UNION ALL SELECT 'order_item', id FROM shop_order_item
    UNION ALL SELECT 'payment', id FROM shop_payment
    UNION ALL SELECT 'shipment', id FROM shop_shipment
    UNION ALL SELECT 'bill', id FROM shop_bill
),
links (table_name, id, column_name, parent, parent_id, cascades) AS (
    SELECT 'address', id, 'user_id', 'users', user_id, true FROM shop_address
    UNION ALL
    SELECT 'subcategory', id, 'category_id', 'category', category_id, true FROM shop_subcategory
    UNION ALL
    SELECT 'product', id, 'subcategory_id', 'subcategory', subcategory_id, false FROM shop_product
    UNION ALL
    SELECT 'orders', id, 'user_id', 'users', user_id, false FROM shop_orders
    UNION ALL
    SELECT 'orders', id, 'address_id', 'address', address_id, false FROM shop_orders
    UNION ALL
    SELECT 'order_item', id, 'order_id', 'orders', order_id, true FROM shop_order_item
    UNION ALL
    SELECT 'order_item', id, 'product_id', 'product', product_id, false FROM shop_order_item
    UNION ALL
    SELECT 'payment', id, 'order_id', 'orders', order_id, false FROM shop_payment
    UNION ALL
    SELECT 'shipment', id, 'order_id', 'orders', order_id, false FROM shop_shipment
    UNION ALL
    SELECT 'bill', id, 'order_id', 'orders', order_id, false FROM shop_bill
),
orphans AS (
    SELECT links.table_name, links.id, column_name, parent_id AS missing_id
    FROM links
    ANTI JOIN row_ids ON row_ids.table_name = parent AND row_ids.id = parent_id
)
