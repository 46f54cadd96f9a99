SELECT review_id, order_item_id, date_key, user_id, product_id, product_from, rating
FROM clean_reviews
SEMI JOIN dim_customer_load USING (user_id)
JOIN version_key_ranges USING (product_id)
WHERE rule_name IS NULL
  AND date_key BETWEEN first_key AND last_key AND date_key BETWEEN 20200101 AND 20301231
QUALIFY review_id = min(review_id) OVER (PARTITION BY order_item_id)
