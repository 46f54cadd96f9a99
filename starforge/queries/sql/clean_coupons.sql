SELECT coupon_id, upper(tidy(coupon.code)) AS code,
       label(coupon.discount_type, ['Percentage', 'Fixed']) AS discount_type,
       coupon.discount_value, coupon.valid_from, coupon.valid_until,
       CASE WHEN discount_type IS NULL OR coalesce(coupon.discount_value, -1) < 0 THEN 'coupon_rule'
            WHEN coupon.valid_until < coupon.valid_from THEN 'coupon_window' END AS rule_name
FROM current_order_coupons
WHERE coupon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY polled_at DESC, order_id DESC) = 1
