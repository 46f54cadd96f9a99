WITH levels AS (
    SELECT seen, category_id, [category_level1, category_level2, category_level3] AS names
    FROM category_trees
)
SELECT n.id AS product_id, coalesce(change_type, 'category') AS cause,
       o.id IS NOT NULL AND coalesce(nl.names, ['N/A', 'N/A', 'N/A'])
           != coalesce(ol.names, ['N/A', 'N/A', 'N/A']) AS levels_changed
FROM current_products n
LEFT JOIN previous_products o ON o.id = n.id
LEFT JOIN row_fingerprint_diff d ON d.product_id = n.id
LEFT JOIN levels nl ON nl.seen = 'now' AND nl.category_id = n.category_id
LEFT JOIN levels ol ON ol.seen = 'before' AND ol.category_id = o.category_id
WHERE change_type IS NOT NULL OR EXISTS (
    SELECT id, parent_category_id, name FROM current_categories
    EXCEPT
    SELECT id, parent_category_id, name FROM previous_categories
)
