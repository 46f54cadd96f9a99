SELECT order_id, coupon_id, date_key, user_id, discount_applied,
       IF(date_key IS NOT NULL AND discount_applied >= 0, NULL, 'orphan_or_amount') AS rule_name
FROM current_order_coupons
LEFT JOIN order_headers USING (order_id)
