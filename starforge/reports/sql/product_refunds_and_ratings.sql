SELECT *, IF(net_revenue > 0, refunded::DOUBLE / net_revenue::DOUBLE, NULL) AS refund_share
FROM (
    SELECT p.product_id, name,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM net_sales
            WHERE product_id = p.product_id) AS units,
           (SELECT coalesce(sum(net), 0) FROM net_sales WHERE product_id = p.product_id) AS net_revenue,
           (SELECT count(*) FROM fact_return_load WHERE product_id = p.product_id) AS return_count,
           (SELECT coalesce(sum(refund_amount), 0) FROM fact_return_load
            WHERE product_id = p.product_id AND return_status = 'Refunded') AS refunded,
           (SELECT count(*) FROM fact_review_load WHERE product_id = p.product_id) AS review_count,
           (SELECT avg(rating) FROM fact_review_load WHERE product_id = p.product_id) AS avg_rating
    FROM dim_product_load p
    WHERE is_current
)
