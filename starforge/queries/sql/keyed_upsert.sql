SELECT n.id AS order_id, n.* EXCLUDE (id, polled_at),
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.polled_at = o.polled_at THEN 'untouched'
            WHEN (n.user_id, n.shipping_address_id, n.order_date, n.total_amount, n.status)
                 IS NOT DISTINCT FROM
                 (o.user_id, o.shipping_address_id, o.order_date, o.total_amount, o.status)
                THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM current_orders n
LEFT JOIN previous_orders o ON o.id = n.id
