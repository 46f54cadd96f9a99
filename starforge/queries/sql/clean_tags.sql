SELECT tag_id, name, NULL::VARCHAR AS rule_name
FROM tag_entries
QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY polled_at DESC, name) = 1
