SELECT r.id AS return_id, order_item_id, strftime(return_date, '%Y%m%d')::INT AS date_key,
       l.user_id, l.product_id, l.seller_id,
       label(status, ['Requested', 'Approved', 'Rejected', 'Refunded']) AS return_status,
       tidy(r.reason) AS reason, refund_amount,
       CASE WHEN l.user_id IS NULL OR l.seller_id IS NULL THEN 'orphan'
            WHEN return_status IS NULL OR refund_amount IS NULL OR return_date IS NULL
                THEN 'type_cast'
            WHEN refund_amount < 0 OR refund_amount > l.subtotal THEN 'refund_rule' END AS rule_name
FROM current_returns r
LEFT JOIN order_lines l USING (order_item_id)
