SELECT *,
       coalesce(lead(effective_from) OVER (PARTITION BY product_id ORDER BY effective_from) - 1,
                DATE '9999-12-31') AS effective_to,
       effective_to = DATE '9999-12-31' AS is_current
FROM (
    SELECT * EXCLUDE (polled_at)
    FROM versioned_product_states
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_from ORDER BY polled_at DESC) = 1
)
