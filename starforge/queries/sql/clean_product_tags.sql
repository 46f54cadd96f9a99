SELECT DISTINCT product_id, tag_id, NULL::VARCHAR AS rule_name FROM tag_entries
