WITH sold AS (
    SELECT (year(order_day) * 10 + quarter(order_day))::INT AS quarter_key, category_level1,
           product_id, name, sum(quantity)::BIGINT AS units, sum(net) AS net_revenue
    FROM net_sales
    JOIN dim_product_load USING (product_id)
    WHERE is_current
    GROUP BY ALL
)
SELECT quarter_key, category_level1,
       (row_number() OVER (category ORDER BY net_revenue DESC, product_id))::INT AS sales_rank,
       product_id, name, units, net_revenue, sum(net_revenue) OVER category AS category_revenue
FROM sold
WINDOW category AS (PARTITION BY quarter_key, category_level1)
QUALIFY sales_rank <= 10
