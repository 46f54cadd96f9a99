WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS with_product
    FROM (SELECT DISTINCT order_id, product_id FROM net_sales)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.with_product AS orders_a, b.with_product AS orders_b
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 3
