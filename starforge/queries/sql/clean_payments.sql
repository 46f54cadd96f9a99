SELECT * EXCLUDE (polled_at)
FROM payment_states
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY polled_at DESC) = 1
