SELECT cart_id, product_id, user_id, quantity, added_at, polled_at,
       count(*) OVER item - 1 AS superseded
FROM cart_items
WINDOW item AS (PARTITION BY cart_id, product_id)
QUALIFY row_number() OVER (item ORDER BY added_at DESC NULLS LAST, polled_at DESC) = 1
