SELECT order_id, count(granted) AS coupon_count, coalesce(sum(granted), 0) AS coupon_total,
       count(allocated) AS line_count, coalesce(sum(allocated), 0) AS allocated_total,
       coupon_total - allocated_total AS difference,
       CASE WHEN difference = 0 THEN 'balanced' WHEN line_count = 0 THEN 'no_lines'
            ELSE 'mismatch' END AS verdict
FROM (
    SELECT order_id, discount_applied AS granted FROM fact_order_coupon_load
    UNION ALL BY NAME
    SELECT order_id, allocated_discount AS allocated FROM fact_sales_load
)
GROUP BY order_id
HAVING coupon_count > 0 OR bool_or(allocated != 0)
