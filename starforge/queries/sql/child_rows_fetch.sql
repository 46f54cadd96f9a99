SELECT * FROM current_order_items WHERE order_id IN (SELECT id FROM new_plus_open_scan)
