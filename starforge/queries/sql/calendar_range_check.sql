SELECT shipment_id, shipped_date_key, estimated_delivery_date_key, actual_delivery_date_key
FROM keyed_shipments
WHERE NOT in_calendar
