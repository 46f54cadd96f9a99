WITH states AS (
    SELECT source_table, id, 0 AS second_id, polled_at FROM id_table_states
    UNION ALL SELECT 'categories', id, 0, polled_at FROM categories
    UNION ALL SELECT 'products', id, 0, polled_at FROM products
    UNION ALL SELECT 'order_items', id, 0, polled_at FROM order_items
    UNION ALL SELECT 'order_coupons', order_id, coupon_id, polled_at FROM order_coupons
    UNION ALL SELECT 'cart_items', cart_id, product_id, polled_at FROM cart_items
)
SELECT t.source_table, count(DISTINCT (id, second_id)) FILTER (id IS NOT NULL) AS row_count,
       column_count, max(id) AS max_id, max(polled_at) AS last_polled_at
FROM (VALUES
    ('shop_users', 5), ('addresses', 6), ('categories', 4), ('products', 10), ('shop_orders', 6),
    ('order_items', 7), ('order_coupons', 5), ('payments', 8), ('shipments', 9),
    ('item_returns', 7), ('product_reviews', 7), ('cart_items', 6)
) t(source_table, column_count)
LEFT JOIN states s ON s.source_table = t.source_table AND polled_at <= TIMESTAMP '2026-03-01'
GROUP BY t.source_table, column_count
