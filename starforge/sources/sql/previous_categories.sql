SELECT * FROM categories
WHERE polled_at <= TIMESTAMP '2026-03-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) = 1
