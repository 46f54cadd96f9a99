SELECT return_id, order_item_id, date_key, user_id, product_id, product_from, seller_id,
       return_status, reason, refund_amount
FROM clean_returns
SEMI JOIN dim_customer_load USING (user_id)
JOIN version_key_ranges USING (product_id)
WHERE rule_name IS NULL AND seller_id IN (SELECT user_id FROM dim_seller_load)
  AND date_key BETWEEN first_key AND last_key AND date_key BETWEEN 20200101 AND 20301231
