WITH daily AS (
    SELECT country, order_day AS full_date, sum(net) AS net
    FROM net_sales
    JOIN dim_geography_load USING (address_id)
    GROUP BY ALL
), grid AS (
    SELECT country, unnest(generate_series(
               (SELECT min(full_date) FROM daily), (SELECT max(full_date) FROM daily), INTERVAL 1 DAY
           ))::DATE AS full_date
    FROM (SELECT DISTINCT country FROM daily)
), filled AS (
    SELECT country, full_date, coalesce(net, 0) AS net_revenue
    FROM grid
    LEFT JOIN daily USING (country, full_date)
)
SELECT f.*,
       sum(f.net_revenue) OVER (PARTITION BY f.country ORDER BY f.full_date
                                RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
       sum(f.net_revenue) OVER (PARTITION BY f.country, year(f.full_date) ORDER BY f.full_date)
           AS revenue_ytd,
       p.net_revenue AS revenue_prior_year
FROM filled f
LEFT JOIN filled p ON p.country = f.country AND p.full_date = f.full_date - 364
