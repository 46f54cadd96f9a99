SELECT coalesce(date_key // 100, 0) AS month_key,
       CASE WHEN rule_name IS NOT NULL THEN rule_name
            WHEN unresolved != '' THEN 'orphan_key'
            WHEN date_key NOT BETWEEN 20200101 AND 20301231 THEN 'date_not_in_dim'
            ELSE 'loaded' END AS outcome,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(subtotal), 0) AS subtotal
FROM keyed_sales
GROUP BY ALL
