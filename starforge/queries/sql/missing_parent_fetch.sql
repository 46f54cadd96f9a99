WITH batch AS (
    SELECT source_table, id FROM new_and_open_ids
    UNION ALL SELECT 'order_items', id FROM child_rows_fetch
    UNION ALL SELECT 'products', product_id FROM change_cascade
), returned AS (
    SELECT order_item_id AS id FROM current_returns
    WHERE id IN (SELECT id FROM batch WHERE source_table = 'item_returns')
), fetched AS (
    SELECT * FROM current_order_items
    SEMI JOIN returned USING (id)
    ANTI JOIN child_rows_fetch USING (id)
), needed AS (
    SELECT 'order_items' AS source_table, id FROM returned
    UNION SELECT 'shop_orders', order_id FROM current_payments
          WHERE id IN (SELECT id FROM batch WHERE source_table = 'payments')
    UNION SELECT 'shop_orders', order_id FROM current_shipments
          WHERE id IN (SELECT id FROM batch WHERE source_table = 'shipments')
    UNION SELECT 'shop_orders', order_id FROM fetched
    UNION SELECT 'products', product_id FROM fetched
    UNION SELECT 'products', product_id FROM child_rows_fetch
    UNION SELECT 'shop_users', seller_id FROM current_products
          WHERE id IN (SELECT product_id FROM change_cascade)
), existing AS (
    SELECT source_table, id, true AS found FROM id_table_records
    UNION SELECT 'order_items', id, true FROM order_items
    UNION SELECT 'products', id, true FROM products
)
SELECT source_table AS parent_table, id AS parent_id, coalesce(found, false) AS found
FROM needed
ANTI JOIN batch USING (source_table, id)
LEFT JOIN existing USING (source_table, id)
