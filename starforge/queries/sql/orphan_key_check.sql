SELECT order_item_id, user_id, seller_id, address_id, product_id,
       'unresolved dimensions: ' || unresolved AS reason
FROM keyed_sales
WHERE rule_name IS NULL AND unresolved != ''
