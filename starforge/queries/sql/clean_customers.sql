SELECT id AS user_id, lower(tidy(u.email)) AS email,
       coalesce(nullif(tidy(u.full_name), ''), 'Unknown') AS full_name, created_at AS registered_at,
       IF(u.email LIKE '%@%', NULL, 'email_format') AS rule_name
FROM current_users u
