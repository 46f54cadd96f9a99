SELECT * EXCLUDE (rule_name) FROM clean_coupons WHERE rule_name IS NULL
