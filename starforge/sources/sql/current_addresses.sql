SELECT * FROM addresses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) = 1
