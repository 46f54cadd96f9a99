SELECT l.* EXCLUDE (rule_name), coalesce(a.allocated_discount, 0) AS allocated_discount, l.rule_name
FROM order_lines l
LEFT JOIN discount_allocation a USING (order_item_id)
