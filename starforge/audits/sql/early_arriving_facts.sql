WITH arrivals AS (
    SELECT source_table, id, min(polled_at) AS arrived FROM id_table_states GROUP BY ALL
    UNION ALL SELECT 'products', id, min(polled_at) FROM products GROUP BY ALL
    UNION ALL SELECT 'order_items', id, min(polled_at) FROM order_items GROUP BY ALL
), links AS (
    SELECT 'shop_orders.user_id' AS reference_name, id, user_id AS parent_id FROM current_orders
    UNION ALL SELECT 'shop_orders.shipping_address_id', id, shipping_address_id FROM current_orders
    UNION ALL SELECT 'order_items.product_id', id, product_id FROM current_order_items
    UNION ALL SELECT 'item_returns.order_item_id', id, order_item_id FROM current_returns
    UNION ALL SELECT 'order_items.order_id', id, order_id FROM current_order_items
    UNION ALL SELECT 'payments.order_id', id, order_id FROM current_payments
    UNION ALL SELECT 'shipments.order_id', id, order_id FROM current_shipments
)
SELECT reference_name, count(*) FILTER (p.arrived <= c.arrived) AS on_time,
       count(*) FILTER (p.arrived > c.arrived) AS early,
       count(l.id) FILTER (p.id IS NULL) AS missing,
       max((epoch_us(p.arrived) - epoch_us(c.arrived)) // 60000000) FILTER (p.arrived > c.arrived)
           AS max_wait_minutes
FROM (VALUES
    ('shop_orders.user_id', 'shop_users'), ('shop_orders.shipping_address_id', 'addresses'),
    ('order_items.product_id', 'products'), ('item_returns.order_item_id', 'order_items'),
    ('order_items.order_id', 'shop_orders'), ('payments.order_id', 'shop_orders'),
    ('shipments.order_id', 'shop_orders')
) r(reference_name, parent)
LEFT JOIN links l USING (reference_name)
LEFT JOIN arrivals c ON c.source_table = split_part(reference_name, '.', 1) AND c.id = l.id
LEFT JOIN arrivals p ON p.source_table = r.parent AND p.id = l.parent_id
GROUP BY reference_name
