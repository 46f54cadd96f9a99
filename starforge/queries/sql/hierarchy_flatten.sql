SELECT category_id, ids[1] AS root_id, len(path)::INT AS depth, path,
       category_level1, category_level2, category_level3
FROM category_trees
WHERE seen = 'now'
