WITH ranked AS (
    SELECT source_table, id, row_number() OVER (PARTITION BY source_table ORDER BY id) AS place,
           count(*) OVER (PARTITION BY source_table) AS total
    FROM id_table_records
    WHERE source_table NOT IN ('shop_users', 'addresses')
)
SELECT source_table, ((place - 1) // 5000 + 1)::INT AS run_no, count(*) AS row_count,
       min(id) AS first_id, max(id) AS watermark, min(total - place) AS rows_left
FROM ranked
GROUP BY ALL
