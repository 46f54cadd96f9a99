WITH members AS (
    SELECT category_id AS member_id, unnest(ids) AS category_id FROM category_trees WHERE seen = 'now'
), sold AS (
    SELECT p.category_id AS member_id, s.product_id, net
    FROM net_sales s
    JOIN current_products p ON p.id = s.product_id
)
SELECT category_id, depth, count(DISTINCT member_id) AS subtree_categories,
       coalesce(sum(net) FILTER (member_id = category_id), 0) AS own_revenue,
       coalesce(sum(net), 0) AS subtree_revenue, count(DISTINCT product_id) AS products_sold
FROM hierarchy_flatten
JOIN members USING (category_id)
LEFT JOIN sold USING (member_id)
GROUP BY category_id, depth
