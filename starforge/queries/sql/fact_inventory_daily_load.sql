WITH days AS (
    SELECT id, unnest(generate_series(
               min(polled_at)::DATE, (SELECT max(polled_at)::DATE FROM products), INTERVAL 1 DAY
           )) AS midnight
    FROM products
    GROUP BY id
), readings AS (
    SELECT strftime(midnight, '%Y%m%d')::INT AS date_key, p.id AS product_id, seller_id, stock_quantity
    FROM days d
    ASOF JOIN products p ON p.id = d.id AND d.midnight + INTERVAL 1 DAY > p.polled_at
)
SELECT date_key, product_id, product_from, seller_id, stock_quantity
FROM readings
JOIN version_key_ranges USING (product_id)
WHERE stock_quantity >= 0 AND seller_id IN (SELECT user_id FROM dim_seller_load)
  AND date_key BETWEEN first_key AND last_key AND date_key BETWEEN 20200101 AND 20301231
