WITH RECURSIVE links AS (
    SELECT id, [lower(tidy(email))] AS link FROM current_users WHERE email LIKE '%@%'
    UNION
    SELECT user_id,
           [lower(tidy(address_line1)), lower(tidy(postal_code)), lower(tidy(country))] AS link
    FROM current_addresses
    WHERE NOT list_contains(link, '') AND user_id IN (SELECT id FROM current_users)
), reach AS (
    SELECT id AS user_id, id FROM current_users
    UNION
    SELECT r.user_id, b.id FROM reach r JOIN links a USING (id) JOIN links b USING (link)
)
SELECT user_id, min(id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
