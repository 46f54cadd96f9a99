SELECT * FROM current_users
WHERE id IN (SELECT id FROM id_table_records WHERE source_table = 'shop_users' AND is_new)
