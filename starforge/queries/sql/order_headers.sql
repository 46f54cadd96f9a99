SELECT id AS order_id, user_id, shipping_address_id AS address_id, order_date::DATE AS order_day,
       strftime(order_date, '%Y%m%d')::INT AS date_key,
       label(status, ['Pending', 'Processed', 'Shipped', 'Delivered', 'Cancelled']) AS order_status
FROM current_orders
