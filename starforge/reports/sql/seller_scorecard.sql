SELECT d.user_id AS seller_id,
       (SELECT count(DISTINCT order_id) FROM net_sales s WHERE s.seller_id = d.user_id) AS order_count,
       (SELECT count(DISTINCT s.user_id) FROM net_sales s WHERE s.seller_id = d.user_id)
           AS customer_count,
       (SELECT coalesce(sum(net), 0) FROM net_sales s WHERE s.seller_id = d.user_id) AS net_revenue,
       (SELECT count(DISTINCT order_id) FROM fact_sales_load s
        WHERE s.seller_id = d.user_id AND order_status = 'Cancelled') AS cancelled_orders,
       (SELECT count(DISTINCT order_id) FROM net_sales s JOIN fact_shipment_load USING (order_id)
        WHERE s.seller_id = d.user_id AND days_late > 0) AS late_orders,
       (SELECT coalesce(sum(refund_amount), 0) FROM fact_return_load r
        WHERE r.seller_id = d.user_id AND return_status = 'Refunded') AS refunded
FROM dim_seller_load d
