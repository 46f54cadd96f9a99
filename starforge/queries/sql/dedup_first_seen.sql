SELECT id AS review_id, (row_number() OVER (PARTITION BY id ORDER BY polled_at))::INT AS occurrence,
       polled_at, rating,
       CASE WHEN occurrence > 1 THEN 'dedup'
            WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating_rule'
            WHEN created_at IS NULL THEN 'type_cast'
            ELSE 'kept' END AS outcome
FROM product_reviews
