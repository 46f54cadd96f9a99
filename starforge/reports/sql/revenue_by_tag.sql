WITH tagged AS (
    SELECT tag_id, product_id, net, count(*) OVER (PARTITION BY order_item_id) AS tag_count
    FROM net_sales
    JOIN bridge_product_tag_load USING (product_id, product_from)
)
SELECT tag_id, name, count(net) AS line_count, count(DISTINCT product_id) AS product_count,
       coalesce(sum(net), 0) AS net_revenue, coalesce(sum(net / tag_count), 0) AS shared_revenue
FROM dim_tag_load
LEFT JOIN tagged USING (tag_id)
GROUP BY ALL
