WITH outcomes AS (
    SELECT cart_id, c.product_id, c.date_key // 100 AS month_key, category_level1,
           count(s.order_id) > 0 AS was_ordered, bool_or(order_status = 'Delivered') AS was_delivered
    FROM fact_cart_item_load c
    JOIN dim_product_load v ON v.product_id = c.product_id AND v.effective_from = c.product_from
    LEFT JOIN net_sales s ON s.user_id = c.user_id AND s.product_id = c.product_id
        AND s.date_key >= c.date_key
        AND s.order_day <= strptime(c.date_key::VARCHAR, '%Y%m%d')::DATE + 7
    GROUP BY ALL
)
SELECT month_key, category_level1, count(*) AS carted, count(*) FILTER (was_ordered) AS ordered,
       count(*) FILTER (was_delivered) AS delivered, ordered / carted AS conversion
FROM outcomes
GROUP BY month_key, category_level1
