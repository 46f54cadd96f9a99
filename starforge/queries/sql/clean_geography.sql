SELECT id AS address_id, recase(a.city) AS city, recase(a.state) AS state,
       tidy(a.postal_code) AS postal_code, recase(a.country) AS country, NULL::VARCHAR AS rule_name
FROM current_addresses a
