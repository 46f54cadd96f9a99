WITH closing AS (
    SELECT *, date_key // 100 AS month_key
    FROM fact_inventory_daily_load
    QUALIFY row_number() OVER (PARTITION BY product_id, month_key ORDER BY date_key DESC) = 1
)
SELECT month_key, seller_id, count(*) AS product_count,
       count(*) FILTER (stock_quantity = 0) AS out_of_stock,
       sum(stock_quantity)::BIGINT AS closing_units,
       sum(stock_quantity::DECIMAL(20, 0) * current_price) AS closing_value
FROM closing c
JOIN dim_product_load v ON v.product_id = c.product_id AND v.effective_from = c.product_from
GROUP BY ALL
