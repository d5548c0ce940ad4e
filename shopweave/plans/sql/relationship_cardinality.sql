WITH ${foreign_keys},
relations (table_name, column_name, parent) AS (
    VALUES ('address', 'user_id', 'users'), ('subcategory', 'category_id', 'category'),
           ('product', 'subcategory_id', 'subcategory'), ('orders', 'user_id', 'users'),
           ('orders', 'address_id', 'address'), ('order_item', 'order_id', 'orders'),
           ('order_item', 'product_id', 'product'), ('payment', 'order_id', 'orders'),
           ('shipment', 'order_id', 'orders'), ('bill', 'order_id', 'orders')
),
fan_outs AS (
    SELECT r.table_name, r.column_name, p.id, count(l.id) AS children
    FROM relations AS r
    LEFT JOIN row_ids AS p ON p.table_name = r.parent
    LEFT JOIN links AS l
        ON l.table_name = r.table_name AND l.column_name = r.column_name AND l.parent_id = p.id
    GROUP BY ALL
)
SELECT table_name, column_name,
       count(id) AS parents,
       count(id) FILTER (children = 0) AS with_none,
       count(id) FILTER (children = 1) AS with_one,
       count(id) FILTER (children > 1) AS with_many,
       max(children) AS max_children,
       first(id ORDER BY children DESC, id) AS max_parent_id,
       (SELECT count(*) FROM orphans AS o
        WHERE o.table_name = f.table_name AND o.column_name = f.column_name) AS orphans
FROM fan_outs AS f
GROUP BY table_name, column_name
