SELECT id AS shipment_id, arg_max(stage, polled_at) AS shipment_status,
       min(polled_at) FILTER (stage = 'Preparing') AS preparing_at,
       min(polled_at) FILTER (stage = 'In_Transit') AS in_transit_at,
       min(polled_at) FILTER (stage = 'Delivered') AS delivered_at,
       min(polled_at) FILTER (stage = 'Returned') AS returned_at
FROM (
    SELECT *, label(status, ['Preparing', 'In_Transit', 'Delivered', 'Returned']) AS stage
    FROM shipments
)
WHERE stage IS NOT NULL
GROUP BY id
