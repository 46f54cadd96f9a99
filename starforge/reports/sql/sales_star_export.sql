WITH version_tags AS (
    SELECT product_id, product_from, list(name ORDER BY name) AS tags
    FROM bridge_product_tag_load JOIN dim_tag_load USING (tag_id)
    GROUP BY ALL
)
SELECT order_item_id, order_id, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date,
       year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       monthname(full_date) AS month_name, dayname(full_date) AS weekday_name,
       isodow(full_date) >= 6 AS is_weekend, f.user_id, c.full_name AS customer_name, f.seller_id,
       s.full_name AS seller_name, city, state, country, f.product_id, v.name AS product_name,
       v.current_price AS list_price, category_level1, category_level2, category_level3,
       coalesce(t.tags, []) AS tags, order_status, quantity, subtotal, allocated_discount
FROM fact_sales_load f
JOIN dim_customer_load c ON c.user_id = f.user_id
JOIN dim_seller_load s ON s.user_id = f.seller_id
JOIN dim_geography_load g ON g.address_id = f.address_id
JOIN dim_product_load v ON v.product_id = f.product_id AND v.effective_from = f.product_from
LEFT JOIN version_tags t ON t.product_id = f.product_id AND t.product_from = f.product_from
