SELECT source_table, id::VARCHAR AS source_id, cause FROM new_and_open_ids
UNION ALL SELECT 'order_items', id::VARCHAR, 'child' FROM child_rows_fetch
UNION ALL SELECT 'order_coupons', order_id || '-' || coupon_id, 'child'
FROM current_order_coupons WHERE order_id IN (SELECT id FROM new_plus_open_scan)
UNION ALL SELECT 'products', product_id::VARCHAR, 'changed' FROM change_cascade
UNION ALL SELECT 'cart_items', cart_id || '-' || product_id, 'recent' FROM lookback_scan
