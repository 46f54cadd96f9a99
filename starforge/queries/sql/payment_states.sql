WITH cleaned AS (
    SELECT DISTINCT id AS payment_id, polled_at, order_id,
           tidy(p.provider_transaction_id) AS provider_transaction_id,
           strftime(payment_date, '%Y%m%d')::INT AS date_key, o.user_id,
           label(p.payment_method, ['Credit Card', 'Wallet', 'Transfer']) AS payment_method,
           label(p.status, ['Success', 'Failed', 'Pending']) AS payment_status, a.amount
    FROM payments p
    LEFT JOIN order_headers o USING (order_id)
    LEFT JOIN payment_amounts a ON a.raw_amount = p.amount
)
SELECT *,
       CASE WHEN user_id IS NULL THEN 'orphan'
            WHEN payment_method IS NULL OR payment_status IS NULL THEN 'mapping'
            WHEN amount IS NULL OR amount < 0 OR date_key IS NULL OR provider_transaction_id = ''
                THEN 'type_cast' END AS rule_name
FROM cleaned
