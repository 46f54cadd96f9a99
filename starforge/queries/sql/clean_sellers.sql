SELECT s.user_id, coalesce(c.email, '') AS email, coalesce(c.full_name, 'Unknown') AS full_name,
       IF(c.user_id IS NULL, 'orphan', NULL) AS rule_name
FROM (SELECT DISTINCT seller_id AS user_id FROM current_products) s
LEFT JOIN clean_customers c ON c.user_id = s.user_id
