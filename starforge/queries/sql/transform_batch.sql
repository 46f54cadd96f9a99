SELECT step_name, rows_in, rows_in - rows_rejected AS rows_out, rows_rejected
FROM (
    SELECT 'customer', count(*), count(rule_name) FROM clean_customers
    UNION ALL SELECT 'seller', count(*), count(rule_name) FROM clean_sellers
    UNION ALL SELECT 'geography', count(*), count(rule_name) FROM clean_geography
    UNION ALL SELECT 'product', count(*), count(rule_name) FROM clean_products
    UNION ALL SELECT 'coupon', count(*), count(rule_name) FROM clean_coupons
    UNION ALL SELECT 'tag', count(*), count(rule_name) FROM clean_tags
    UNION ALL SELECT 'product_tag', count(*), count(rule_name) FROM clean_product_tags
    UNION ALL SELECT 'sales', count(*), count(rule_name) FROM order_lines
    UNION ALL SELECT 'order_coupon', count(*), count(rule_name) FROM clean_order_coupons
    UNION ALL SELECT 'payment', count(*), count(rule_name) FROM clean_payments
    UNION ALL SELECT 'shipment', count(*), count(rule_name) FROM clean_shipments
    UNION ALL SELECT 'return', count(*), count(rule_name) FROM clean_returns
    UNION ALL SELECT 'review', count(*), count(rule_name) FROM clean_reviews
    UNION ALL SELECT 'inventory', count(*), count(rule_name) FROM clean_inventory
    UNION ALL SELECT 'cart_item', count(*), count(rule_name) FROM clean_cart_items
) steps(step_name, rows_in, rows_rejected)
