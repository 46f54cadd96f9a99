SELECT * EXCLUDE (password_hash) FROM shop_users
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) = 1
