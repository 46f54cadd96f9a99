-- Each valid product state with the start of the version that is open once it has been applied.
WITH marked AS (
    SELECT *,
           (name, description, category_level1, category_level2, category_level3, current_price)
               AS tracked,
           CASE WHEN row_number() OVER history = 1 THEN DATE '1900-01-01'
                WHEN tracked != lag(tracked) OVER history THEN polled_at::DATE END AS opens
    FROM product_states
    WHERE current_price >= 0
    WINDOW history AS (PARTITION BY product_id ORDER BY polled_at)
)
SELECT * EXCLUDE (tracked, opens),
       max(opens) OVER (PARTITION BY product_id ORDER BY polled_at) AS effective_from
FROM marked
