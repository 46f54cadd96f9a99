SELECT id AS review_id, order_item_id, strftime(created_at, '%Y%m%d')::INT AS date_key,
       user_id, product_id, rating,
       CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating_rule'
            WHEN created_at IS NULL THEN 'type_cast' END AS rule_name
FROM current_reviews
