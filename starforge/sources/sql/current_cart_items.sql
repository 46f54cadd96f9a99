SELECT * FROM cart_items
QUALIFY row_number() OVER (PARTITION BY cart_id, product_id ORDER BY polled_at DESC) = 1
