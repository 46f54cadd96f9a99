SELECT id AS product_id, tidy(p.name) AS name, tidy(p.description) AS description,
       tidy(p.name) IS DISTINCT FROM p.name
           OR tidy(p.description) IS DISTINCT FROM p.description AS changed
FROM current_products p
