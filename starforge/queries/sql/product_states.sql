SELECT DISTINCT id AS product_id, tidy(p.name) AS name, tidy(p.description) AS description,
       coalesce(t.category_level1, 'N/A') AS category_level1,
       coalesce(t.category_level2, 'N/A') AS category_level2,
       coalesce(t.category_level3, 'N/A') AS category_level3,
       current_price, polled_at
FROM products p
LEFT JOIN hierarchy_flatten t USING (category_id)
