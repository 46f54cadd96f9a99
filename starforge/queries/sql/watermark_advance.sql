SELECT 'wm:' || source_table AS state_key, watermark::VARCHAR AS old_value,
       IF(pending_rows > 0, max_id, watermark)::VARCHAR AS new_value
FROM backlog_manifest
UNION ALL
SELECT 'ts:cart_items', strftime(max(added_at), '%Y-%m-%d %H:%M:%S'),
       strftime(greatest(max(added_at), (SELECT max(added_at) FROM current_cart_items)),
                '%Y-%m-%d %H:%M:%S')
FROM previous_cart_items
