WITH polls AS (
    SELECT DISTINCT id, polled_at,
           label(o.status, ['Pending', 'Processed', 'Shipped', 'Delivered', 'Cancelled']) AS status
    FROM shop_orders o
), stays AS (
    SELECT * FROM polls
    WHERE status IS NOT NULL
    QUALIFY lag(status, 1, '') OVER (PARTITION BY id ORDER BY polled_at) != status
), moves AS (
    SELECT status AS from_status, lead(status) OVER life AS to_status,
           (epoch_us(lead(polled_at) OVER life) - epoch_us(polled_at)) // 60000000 AS length
    FROM stays
    WINDOW life AS (PARTITION BY id ORDER BY polled_at)
)
SELECT from_status, to_status, count(*) AS transitions, median(length) AS median_minutes,
       max(length) AS max_minutes, from_status IN ('Delivered', 'Cancelled') AS after_final
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
