WITH first_load AS (
    SELECT id AS user_id, lower(tidy(u.email)) AS email,
           coalesce(nullif(tidy(u.full_name), ''), 'Unknown') AS full_name, created_at AS registered_at
    FROM shop_users u
    WHERE polled_at <= TIMESTAMP '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) = 1 AND u.email LIKE '%@%'
)
SELECT n.*,
       CASE WHEN o.user_id IS NULL THEN 'inserted'
            WHEN n.email = o.email AND n.full_name = o.full_name
                 AND n.registered_at IS NOT DISTINCT FROM o.registered_at THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM dim_customer_load n
LEFT JOIN first_load o ON o.user_id = n.user_id
UNION ALL
SELECT *, 'kept' FROM first_load ANTI JOIN dim_customer_load USING (user_id)
