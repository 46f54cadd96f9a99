-- All rows of the seven tables that are captured by id, in one shape.
SELECT 'shop_users' AS source_table, id, polled_at, false AS is_open,
       json_array(email, full_name, created_at) AS content
FROM shop_users
UNION ALL
SELECT 'addresses', id, polled_at, false,
       json_array(user_id, address_line1, address_line2, city, state, postal_code, country)
FROM addresses
UNION ALL
SELECT 'shop_orders', id, polled_at, lower(tidy(status)) IN ('pending', 'processed', 'shipped'),
       json_array(user_id, shipping_address_id, order_date, total_amount, status)
FROM shop_orders
UNION ALL
SELECT 'payments', id, polled_at, lower(tidy(status)) = 'pending',
       json_array(order_id, payment_method, provider_transaction_id, amount, payment_date, status)
FROM payments
UNION ALL
SELECT 'shipments', id, polled_at, lower(tidy(status)) IN ('preparing', 'in_transit'),
       json_array(order_id, carrier_name, tracking_number, shipped_date, estimated_delivery_date,
                  actual_delivery_date, status)
FROM shipments
UNION ALL
SELECT 'item_returns', id, polled_at, lower(tidy(status)) IN ('requested', 'approved'),
       json_array(order_item_id, reason, return_date, refund_amount, status)
FROM item_returns
UNION ALL
SELECT 'product_reviews', id, polled_at, false,
       json_array(user_id, product_id, order_item_id, rating, comment, created_at)
FROM product_reviews
