WITH latest AS (
    SELECT *,
           label(status, ['Pending', 'Processed', 'Shipped', 'Delivered', 'Cancelled']) AS order_status
    FROM shop_orders
    WHERE order_date IS NOT NULL AND order_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) = 1
)
SELECT order_date::DATE AS order_day, order_status,
       order_status IN ('Pending', 'Processed', 'Shipped') AS is_open, count(*) AS order_count,
       sum(total_amount) AS total_amount
FROM latest
GROUP BY ALL
