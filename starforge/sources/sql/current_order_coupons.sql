SELECT * FROM order_coupons
QUALIFY row_number() OVER (PARTITION BY order_id, coupon_id ORDER BY polled_at DESC) = 1
