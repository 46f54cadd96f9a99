SELECT date_key // 100 AS month_key, payment_method, count(*) AS attempts,
       count(*) FILTER (payment_status = 'Success') AS succeeded,
       count(*) FILTER (payment_status = 'Failed') AS failed,
       count(*) FILTER (payment_status = 'Pending') AS pending,
       succeeded / nullif(succeeded + failed, 0) AS success_rate,
       coalesce(sum(amount) FILTER (payment_status = 'Success'), 0) AS collected,
       count(*) FILTER (payment_status = 'Failed' AND paid_later) AS recovered
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM fact_payment_load s
        WHERE s.order_id = p.order_id AND s.payment_id > p.payment_id AND s.payment_status = 'Success'
    ) AS paid_later
    FROM fact_payment_load p
)
GROUP BY month_key, payment_method
