SELECT i.id AS order_item_id, i.product_id, order_day, unit_price,
       t.effective_from AS product_from, t.current_price AS price_then,
       t.category_level1 AS category_then, n.current_price AS price_now,
       n.category_level1 AS category_now
FROM current_order_items i
LEFT JOIN order_headers USING (order_id)
LEFT JOIN dim_product_load t
    ON t.product_id = i.product_id AND order_day BETWEEN t.effective_from AND t.effective_to
LEFT JOIN dim_product_load n ON n.product_id = i.product_id AND n.is_current
