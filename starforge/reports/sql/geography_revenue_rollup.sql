SELECT CASE grouping(country, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS geo_level,
       country, state, city, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS customer_count, sum(net) AS net_revenue
FROM net_sales
JOIN dim_geography_load USING (address_id)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
