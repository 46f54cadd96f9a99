SELECT month_key, category_level1, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(subtotal) AS gross_revenue,
       sum(allocated_discount) AS discount, sum(net) AS net_revenue
FROM net_sales s
JOIN dim_product_load v ON v.product_id = s.product_id AND v.effective_from = s.product_from
GROUP BY ALL
