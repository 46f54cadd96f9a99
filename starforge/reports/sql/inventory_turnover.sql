WITH sold AS (
    SELECT date_key, product_id, sum(quantity) AS units
    FROM fact_sales_load
    WHERE order_status != 'Cancelled'
    GROUP BY ALL
)
SELECT date_key // 100 AS month_key, product_id, count(*) AS stock_days,
       avg(stock_quantity) AS avg_stock, coalesce(sum(units), 0)::BIGINT AS units_sold,
       units_sold / nullif(avg_stock, 0) AS turnover,
       IF(units_sold > 0, avg_stock * stock_days / units_sold, NULL) AS days_of_cover
FROM fact_inventory_daily_load LEFT JOIN sold USING (date_key, product_id)
GROUP BY month_key, product_id
