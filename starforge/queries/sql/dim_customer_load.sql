SELECT * EXCLUDE (rule_name) FROM clean_customers WHERE rule_name IS NULL
