SELECT s.* EXCLUDE (rule_name) REPLACE (c.carrier_name AS carrier_name),
       coalesce(
           least(shipped_date_key, estimated_delivery_date_key, actual_delivery_date_key) >= 20200101
           AND greatest(shipped_date_key, estimated_delivery_date_key, actual_delivery_date_key)
               <= 20301231,
           true) AS in_calendar
FROM clean_shipments s
SEMI JOIN dim_customer_load USING (user_id)
SEMI JOIN dim_geography_load USING (address_id)
JOIN dim_carrier_load c
    ON strip_accents(lower(c.carrier_name)) = strip_accents(lower(s.carrier_name))
WHERE rule_name IS NULL
