SELECT tag_id, name FROM clean_tags
