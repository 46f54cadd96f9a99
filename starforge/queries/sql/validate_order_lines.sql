SELECT order_item_id, order_id, product_id, rule_name FROM order_lines
