SELECT product_id, polled_at, tag.tag_id, lower(tidy(tag.name)) AS name
FROM (SELECT id AS product_id, polled_at, unnest(tags) AS tag FROM current_products)
WHERE tag.tag_id IS NOT NULL
