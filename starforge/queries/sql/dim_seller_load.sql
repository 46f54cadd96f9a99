SELECT user_id, email, full_name
FROM clean_customers
WHERE user_id IN (SELECT seller_id FROM products)
