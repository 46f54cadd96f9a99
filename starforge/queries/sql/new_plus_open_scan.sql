SELECT * EXCLUDE (total_amount) FROM current_orders
WHERE id IN (SELECT id FROM new_and_open_ids WHERE source_table = 'shop_orders')
