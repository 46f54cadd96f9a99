SELECT source_table, id AS source_id,
       IF(old_content IS NULL, 'late_insert', 'missed_update') AS gap_type, polled_at
FROM id_table_records
ANTI JOIN new_and_open_ids USING (source_table, id)
WHERE content IS DISTINCT FROM old_content
