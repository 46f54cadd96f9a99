WITH states AS (
    SELECT source_table, id, 0 AS second_id, polled_at FROM id_table_states
    UNION ALL SELECT 'categories', id, 0, polled_at FROM categories
    UNION ALL SELECT 'products', id, 0, polled_at FROM products
    UNION ALL SELECT 'order_items', id, 0, polled_at FROM order_items
    UNION ALL SELECT 'order_coupons', order_id, coupon_id, polled_at FROM order_coupons
    UNION ALL SELECT 'cart_items', cart_id, product_id, polled_at FROM cart_items
), latest AS (
    SELECT * FROM states
    QUALIFY rank() OVER (PARTITION BY source_table, id, second_id ORDER BY polled_at DESC) = 1
), records AS (
    SELECT 'shop_users' AS source_table, to_json(t) AS record FROM current_users t
    UNION ALL SELECT 'addresses', to_json(t) FROM current_addresses t
    UNION ALL SELECT 'categories', to_json(t) FROM current_categories t
    UNION ALL SELECT 'products', to_json(t) FROM current_products t
    UNION ALL SELECT 'shop_orders', to_json(t) FROM current_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM current_order_items t
    UNION ALL SELECT 'order_coupons', to_json(t) FROM current_order_coupons t
    UNION ALL SELECT 'payments', to_json(t) FROM current_payments t
    UNION ALL SELECT 'shipments', to_json(t) FROM current_shipments t
    UNION ALL SELECT 'item_returns', to_json(t) FROM current_returns t
    UNION ALL SELECT 'product_reviews', to_json(t) FROM current_reviews t
    UNION ALL SELECT 'cart_items', to_json(t) FROM current_cart_items t
), constraints(source_table, refers, distinct_in, required) AS (VALUES
    ('shop_users', [], ['email'], ['email']),
    ('addresses', ['user_id'], [], []),
    ('categories', ['parent_category_id'], [], []),
    ('products', ['category_id', 'seller_id'], [], ['current_price', 'stock_quantity']),
    ('shop_orders', ['user_id', 'shipping_address_id'], [], ['status']),
    ('order_items', ['order_id', 'product_id'], [], ['quantity', 'unit_price', 'subtotal']),
    ('order_coupons', ['order_id'], [], ['discount_applied']),
    ('payments', ['order_id'], ['provider_transaction_id'], ['amount', 'status']),
    ('shipments', ['order_id'], [], ['status']),
    ('item_returns', ['order_item_id'], [], ['refund_amount', 'status']),
    ('product_reviews', ['user_id', 'product_id', 'order_item_id'], ['order_item_id'], ['rating']),
    ('cart_items', ['product_id', 'user_id'], [], ['quantity'])
), parents(field, parent) AS (VALUES
    ('user_id', 'shop_users'), ('seller_id', 'shop_users'), ('shipping_address_id', 'addresses'),
    ('category_id', 'categories'), ('parent_category_id', 'categories'), ('product_id', 'products'),
    ('order_id', 'shop_orders'), ('order_item_id', 'order_items')
), cells AS (
    SELECT check_kind, source_table || '.' || field AS target, field, record IS NOT NULL AS present,
           record ->> field AS cell
    FROM (
        SELECT 'foreign_key' AS check_kind, source_table, unnest(refers) AS field FROM constraints
        UNION ALL SELECT 'unique', source_table, unnest(distinct_in) FROM constraints
        UNION ALL SELECT 'not_null', source_table, unnest(required) FROM constraints
    )
    LEFT JOIN records USING (source_table)
)
SELECT 'primary_key' AS check_kind, source_table AS target,
       count(id) - count(DISTINCT (id, second_id)) FILTER (id IS NOT NULL) AS violations
FROM constraints
LEFT JOIN latest USING (source_table)
GROUP BY source_table
UNION ALL
SELECT check_kind, target,
       CASE check_kind
           WHEN 'not_null' THEN count(*) FILTER (present AND cell IS NULL)
           WHEN 'foreign_key' THEN count(cell) FILTER (known.id IS NULL)
           ELSE count(nullif(tidy(cell), '')) - count(DISTINCT nullif(lower(tidy(cell)), '')) END
FROM cells
LEFT JOIN parents USING (field)
LEFT JOIN (SELECT DISTINCT source_table, id::VARCHAR AS id FROM states) known
    ON known.source_table = parent AND known.id = cell
GROUP BY check_kind, target
