WITH members AS (
    SELECT user_id, registered_at, strftime(registered_at, '%Y%m')::INT AS cohort_key,
           count(*) OVER (PARTITION BY cohort_key) AS cohort_size
    FROM dim_customer_load
), bought AS (
    SELECT *, ((month_key // 100 - cohort_key // 100) * 12 + month_key % 100 - cohort_key % 100)::INT
               AS month_offset
    FROM members
    JOIN net_sales USING (user_id)
)
SELECT cohort_key, month_offset, cohort_size, count(DISTINCT user_id) AS active_customers,
       sum(net) AS net_revenue, count(DISTINCT user_id) / cohort_size AS retention
FROM bought
WHERE month_offset >= 0
GROUP BY cohort_key, month_offset, cohort_size
