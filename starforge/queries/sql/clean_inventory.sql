SELECT 20260331 AS date_key, id AS product_id, seller_id, stock_quantity,
       IF(stock_quantity >= 0, NULL, 'stock_rule') AS rule_name
FROM current_products
