WITH cents AS (
    SELECT order_item_id, order_id, subtotal, coalesce(discount, 0) AS order_discount,
           (order_discount * 100)::HUGEINT AS amount,
           amount * (subtotal * 100)::HUGEINT AS product,
           nullif((sum(subtotal) OVER (PARTITION BY order_id) * 100)::HUGEINT, 0) AS total
    FROM order_lines
    LEFT JOIN (
        SELECT order_id, sum(discount_applied) AS discount FROM current_order_coupons GROUP BY ALL
    ) USING (order_id)
    WHERE rule_name IS NULL
), rounded AS (
    SELECT *, abs(product) // abs(total) AS floored, 2 * (abs(product) % abs(total)) AS twice_rest,
           sign(product) * sign(total) * (floored
               + (twice_rest > abs(total) OR (twice_rest = abs(total) AND floored % 2 = 1))::INT
           ) AS part
    FROM cents
)
SELECT order_item_id, order_id, subtotal, order_discount::DECIMAL(38, 2) AS order_discount,
       try_cast(0.01 * try_cast(coalesce(
           part + IF(order_item_id = max(order_item_id) OVER o, amount - sum(part) OVER o, 0), 0
       ) AS BIGINT) AS DECIMAL(12, 2)) AS allocated_discount
FROM rounded
WINDOW o AS (PARTITION BY order_id)
