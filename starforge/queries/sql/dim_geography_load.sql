SELECT * EXCLUDE (rule_name) FROM clean_geography
