SELECT product_id, added_at::DATE AS added_day, count(DISTINCT (cart_id, added_at)) AS additions,
       max(added_at) AS last_added_at
FROM cart_items
WHERE user_id IS NOT NULL AND added_at IS NOT NULL AND quantity > 0
GROUP BY ALL
