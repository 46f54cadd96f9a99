SELECT source_table, id, IF(is_new, 'new', 'open') AS cause
FROM id_table_records
WHERE is_new OR was_open
