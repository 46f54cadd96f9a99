SELECT cart_id, product_id, strftime(added_at, '%Y%m%d')::INT AS date_key, user_id, quantity,
       CASE WHEN user_id IS NULL THEN 'orphan'
            WHEN added_at IS NULL OR coalesce(quantity, 0) <= 0 THEN 'quantity_rule' END AS rule_name
FROM current_cart_items
