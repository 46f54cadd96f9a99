SELECT * EXCLUDE (polled_at), IF(current_price >= 0, NULL, 'price_rule') AS rule_name
FROM product_states
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY polled_at DESC) = 1
