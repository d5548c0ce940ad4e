failed_checks (table_name, id, column_name, bad_value) AS (
    SELECT 'product', id, 'price', price::DECIMAL(12, 2) FROM shop_product WHERE price < 0
    UNION ALL SELECT 'product', id, 'stock', stock FROM shop_product WHERE stock < 0
    UNION ALL SELECT 'order_item', id, 'quantity', quantity FROM shop_order_item WHERE quantity <= 0
    UNION ALL SELECT 'payment', id, 'amount', amount FROM shop_payment WHERE amount <= 0
),
bad_labels (table_name, id, column_name, label) AS (
    SELECT 'users', id, 'role', role FROM shop_users
    WHERE role NOT IN ('ADMIN', 'MANAGER', 'CLIENT')
    UNION ALL SELECT 'orders', id, 'status', status FROM shop_orders
    WHERE status NOT IN ('CART', 'PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    UNION ALL SELECT 'payment', id, 'status', status FROM shop_payment
    WHERE status NOT IN ('PENDING', 'COMPLETED', 'FAILED', 'REFUNDED')
    UNION ALL SELECT 'shipment', id, 'status', status FROM shop_shipment
    WHERE status NOT IN ('PENDING', 'SHIPPED', 'IN_TRANSIT', 'DELIVERED', 'RETURNED')
),
unique_keys (table_name, id, key) AS (
    SELECT 'users', id, email FROM shop_users
    UNION ALL SELECT 'category', id, name FROM shop_category
    UNION ALL SELECT 'subcategory', id, category_id || '/' || name FROM shop_subcategory
    UNION ALL SELECT 'order_item', id, order_id || '/' || product_id FROM shop_order_item
    UNION ALL SELECT 'bill', id, reference FROM shop_bill
),
shared_keys AS (
    SELECT table_name, id, min(id) OVER same AS first_id, count(*) OVER same AS copies
    FROM unique_keys
    WINDOW same AS (PARTITION BY table_name, lower(strip_accents(rtrim(key, ' '))))
    QUALIFY copies > 1
)
