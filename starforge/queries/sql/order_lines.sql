SELECT i.id AS order_item_id, i.order_id, o.date_key, o.user_id, p.seller_id, i.product_id,
       o.address_id, o.order_status, i.quantity, i.unit_price, i.subtotal,
       CASE WHEN o.order_id IS NULL OR p.id IS NULL THEN 'orphan'
            WHEN unit_price IS NULL OR subtotal IS NULL OR quantity IS NULL
                 OR order_day IS NULL OR order_status IS NULL THEN 'type_cast'
            WHEN subtotal != quantity::DECIMAL(20, 0) * unit_price THEN 'subtotal_rule'
       END AS rule_name
FROM current_order_items i
LEFT JOIN order_headers o ON o.order_id = i.order_id
LEFT JOIN current_products p ON p.id = i.product_id
