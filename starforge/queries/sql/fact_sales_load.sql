SELECT order_item_id, order_id, date_key, user_id, seller_id, product_id, product_from, address_id,
       order_status, quantity, unit_price, subtotal, allocated_discount
FROM keyed_sales
WHERE rule_name IS NULL AND unresolved = '' AND date_key BETWEEN 20200101 AND 20301231
