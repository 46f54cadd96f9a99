WITH days AS (
    SELECT carrier_name, estimated_delivery_date_key, unnest(range(
               strptime(shipped_date_key::VARCHAR, '%Y%m%d'),
               strptime(least(actual_delivery_date_key, 20260401)::VARCHAR, '%Y%m%d'),
               INTERVAL 1 DAY
           ))::DATE AS full_date
    FROM fact_shipment_load
)
SELECT carrier_name, full_date, count(*) AS in_transit,
       count(*) FILTER (estimated_delivery_date_key < strftime(full_date, '%Y%m%d')::INT) AS overdue
FROM days
GROUP BY carrier_name, full_date
