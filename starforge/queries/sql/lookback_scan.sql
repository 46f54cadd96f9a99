SELECT cart_id, product_id, quantity, added_at, coalesce(added_at <= watermark, false) AS in_overlap
FROM (SELECT *, (SELECT max(added_at) FROM previous_cart_items) AS watermark FROM current_cart_items)
WHERE watermark IS NULL OR added_at >= watermark - INTERVAL 5 MINUTE
