SELECT * EXCLUDE (rule_name)
FROM clean_order_coupons
SEMI JOIN dim_customer_load USING (user_id)
SEMI JOIN dim_coupon_load USING (coupon_id)
WHERE rule_name IS NULL AND date_key BETWEEN 20200101 AND 20301231
