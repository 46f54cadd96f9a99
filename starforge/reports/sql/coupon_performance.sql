SELECT coupon_id, code, count(order_id) AS use_count, count(DISTINCT user_id) AS customer_count,
       coalesce(sum(discount_applied), 0) AS discount_total,
       count(*) FILTER (date_key < strftime(valid_from, '%Y%m%d')::INT
                        OR date_key > strftime(valid_until, '%Y%m%d')::INT) AS outside_window,
       coalesce(sum(net), 0) AS net_revenue
FROM dim_coupon_load
LEFT JOIN fact_order_coupon_load USING (coupon_id)
LEFT JOIN (SELECT order_id, sum(net) AS net FROM net_sales GROUP BY ALL) USING (order_id)
GROUP BY ALL
