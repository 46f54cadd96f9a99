-- The flattened tree now and at the previous run.
WITH RECURSIVE nodes AS (
    SELECT 'now' AS seen, * FROM current_categories
    UNION ALL
    SELECT 'before', * FROM previous_categories
), walk AS (
    SELECT seen, id AS category_id, parent_category_id AS next_id, [id] AS ids, [tidy(name)] AS path
    FROM nodes
    UNION ALL
    SELECT w.seen, w.category_id, n.parent_category_id, [n.id] || w.ids, [tidy(n.name)] || w.path
    FROM walk w
    JOIN nodes n ON n.seen = w.seen AND n.id = w.next_id
    WHERE NOT list_contains(w.ids, n.id)
)
SELECT seen, category_id, ids, path,
       coalesce(path[1], 'N/A') AS category_level1,
       coalesce(path[2], 'N/A') AS category_level2,
       coalesce(path[3], 'N/A') AS category_level3
FROM walk
QUALIFY row_number() OVER (PARTITION BY seen, category_id ORDER BY len(ids) DESC) = 1
