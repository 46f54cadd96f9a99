SELECT min(s.carrier_name) AS carrier_name
FROM clean_shipments s
WHERE rule_name IS NULL
GROUP BY strip_accents(lower(s.carrier_name))
