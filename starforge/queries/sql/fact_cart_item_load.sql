SELECT cart_id, product_id, product_from, date_key, user_id, quantity
FROM clean_cart_items
SEMI JOIN dim_customer_load USING (user_id)
JOIN version_key_ranges USING (product_id)
WHERE rule_name IS NULL
  AND date_key BETWEEN first_key AND last_key AND date_key BETWEEN 20200101 AND 20301231
