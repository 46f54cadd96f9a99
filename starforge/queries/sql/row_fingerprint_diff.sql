SELECT n.id AS product_id, IF(o.id IS NULL, 'new', 'changed') AS change_type,
       n.current_price, n.stock_quantity
FROM current_products n
LEFT JOIN previous_products o ON o.id = n.id
WHERE (n.category_id, n.seller_id, n.current_price, n.stock_quantity, n.version, n.name,
       n.description)
      IS DISTINCT FROM
      (o.category_id, o.seller_id, o.current_price, o.stock_quantity, o.version, o.name,
       o.description)
