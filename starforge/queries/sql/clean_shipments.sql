SELECT id AS shipment_id, order_id, tidy(s.tracking_number) AS tracking_number, user_id, address_id,
       coalesce(nullif(recase(s.carrier_name), ''), 'Unknown') AS carrier_name,
       label(status, ['Preparing', 'In_Transit', 'Delivered', 'Returned']) AS shipment_status,
       strftime(shipped_date, '%Y%m%d')::INT AS shipped_date_key,
       strftime(estimated_delivery_date, '%Y%m%d')::INT AS estimated_delivery_date_key,
       strftime(actual_delivery_date, '%Y%m%d')::INT AS actual_delivery_date_key,
       (shipped_date::DATE - order_day)::INT AS days_to_ship,
       (actual_delivery_date::DATE - shipped_date::DATE)::INT AS days_to_deliver,
       (actual_delivery_date::DATE - estimated_delivery_date::DATE)::INT AS days_late,
       CASE WHEN user_id IS NULL THEN 'orphan'
            WHEN shipment_status IS NULL THEN 'mapping'
            WHEN actual_delivery_date::DATE < shipped_date::DATE THEN 'delivery_before_ship'
       END AS rule_name
FROM current_shipments s
LEFT JOIN order_headers USING (order_id)
