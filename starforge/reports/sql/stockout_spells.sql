WITH days AS (
    SELECT product_id, stock_quantity, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date
    FROM fact_inventory_daily_load
), spells AS (
    SELECT product_id, min(full_date) AS first_day, max(full_date) AS last_day,
           count(*)::INT AS day_count
    FROM (
        SELECT *, full_date - (row_number() OVER (PARTITION BY product_id ORDER BY full_date))::INT
                   AS spell
        FROM days
        WHERE stock_quantity = 0
    )
    GROUP BY product_id, spell
)
SELECT s.*, d.stock_quantity AS restocked_to
FROM spells s
LEFT JOIN days d ON d.product_id = s.product_id AND d.full_date = s.last_day + 1
