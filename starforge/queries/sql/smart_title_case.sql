WITH spellings AS (
    SELECT 'city' AS column_name, city AS raw_value FROM addresses
    UNION ALL SELECT 'state', state FROM addresses
    UNION ALL SELECT 'country', country FROM addresses
    UNION ALL SELECT 'carrier_name', carrier_name FROM shipments
)
SELECT *, recase(raw_value) AS recased
FROM (SELECT column_name, raw_value, count(*) AS row_count FROM spellings GROUP BY ALL)
