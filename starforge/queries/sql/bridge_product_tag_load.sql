SELECT DISTINCT v.product_id, v.effective_from AS product_from, e.tag.tag_id
FROM (SELECT id, polled_at, unnest(tags) AS tag FROM products) e
ASOF JOIN versioned_product_states v ON v.product_id = e.id AND e.polled_at >= v.polled_at
WHERE e.tag.tag_id IN (SELECT tag_id FROM dim_tag_load)
