SELECT product_id, effective_from AS product_from,
       strftime(effective_from, '%Y%m%d')::INT AS first_key,
       strftime(effective_to, '%Y%m%d')::INT AS last_key
FROM dim_product_load
