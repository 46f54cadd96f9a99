SELECT n.product_id, n.effective_from AS changed_on, o.current_price AS old_price,
       n.current_price AS new_price,
       coalesce(sum(quantity) FILTER (order_day < n.effective_from), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_day >= n.effective_from), 0)::BIGINT AS units_after,
       coalesce(sum(net) FILTER (order_day < n.effective_from), 0) AS net_before,
       coalesce(sum(net) FILTER (order_day >= n.effective_from), 0) AS net_after
FROM dim_product_load n
JOIN dim_product_load o ON o.product_id = n.product_id AND o.effective_to = n.effective_from - 1
LEFT JOIN net_sales s ON s.product_id = n.product_id
    AND order_day BETWEEN n.effective_from - 14 AND n.effective_from + 13
WHERE o.current_price != n.current_price
GROUP BY ALL
