WITH spellings AS (
    SELECT 'order_status' AS domain_name, status AS raw_value,
           ['Pending', 'Processed', 'Shipped', 'Delivered', 'Cancelled'] AS members
    FROM shop_orders
    UNION ALL
    SELECT 'payment_method', payment_method, ['Credit Card', 'Wallet', 'Transfer'] FROM payments
    UNION ALL
    SELECT 'payment_status', status, ['Success', 'Failed', 'Pending'] FROM payments
    UNION ALL
    SELECT 'shipment_status', status, ['Preparing', 'In_Transit', 'Delivered', 'Returned']
    FROM shipments
    UNION ALL
    SELECT 'return_status', status, ['Requested', 'Approved', 'Rejected', 'Refunded']
    FROM item_returns
)
SELECT domain_name, raw_value, label(raw_value, members) AS label,
       list_position(members, label(raw_value, members)) AS label_key, row_count
FROM (SELECT *, count(*) AS row_count FROM spellings GROUP BY ALL)
