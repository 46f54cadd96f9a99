SELECT * FROM cart_items
WHERE polled_at <= TIMESTAMP '2026-03-01'
QUALIFY row_number() OVER (PARTITION BY cart_id, product_id ORDER BY polled_at DESC) = 1
