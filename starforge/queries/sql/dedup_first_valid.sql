WITH numbered AS (
    SELECT id AS product_id, (row_number() OVER (PARTITION BY id ORDER BY polled_at))::INT AS occurrence,
           polled_at, current_price
    FROM products
)
SELECT *,
       CASE sign(occurrence - min(occurrence) FILTER (current_price >= 0) OVER product)
            WHEN 0 THEN 'kept' WHEN 1 THEN 'dedup' ELSE 'price_rule' END AS outcome
FROM numbered
WINDOW product AS (PARTITION BY product_id)
