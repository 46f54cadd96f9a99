SELECT order_id, coalesce(sum(owed), 0) AS billed, coalesce(sum(received), 0) AS paid,
       count(received) AS paid_attempts, coalesce(sum(refund), 0) AS refunded,
       billed - paid AS balance,
       CASE sign(balance) WHEN 0 THEN 'settled' WHEN 1 THEN 'underpaid' ELSE 'overpaid' END AS verdict
FROM (
    SELECT order_id, IF(order_status = 'Cancelled', 0, subtotal - allocated_discount) AS owed
    FROM fact_sales_load
    UNION ALL BY NAME
    SELECT order_id, IF(payment_status = 'Success', amount, NULL) AS received FROM fact_payment_load
    UNION ALL BY NAME
    SELECT order_id, refund_amount AS refund
    FROM fact_sales_load
    JOIN fact_return_load USING (order_item_id)
    WHERE return_status = 'Refunded'
)
GROUP BY order_id
