SELECT 'shop_orders' AS source_table, order_id AS source_id
FROM fact_sales_load WHERE order_status IN ('Pending', 'Processed', 'Shipped')
UNION SELECT 'payments', payment_id FROM fact_payment_load WHERE payment_status = 'Pending'
UNION SELECT 'shipments', shipment_id
FROM fact_shipment_load WHERE shipment_status IN ('Preparing', 'In_Transit')
UNION SELECT 'item_returns', return_id
FROM fact_return_load WHERE return_status IN ('Requested', 'Approved')
