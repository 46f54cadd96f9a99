SELECT *, subtotal - allocated_discount AS net, date_key // 100 AS month_key,
       strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS order_day
FROM fact_sales_load
WHERE order_status != 'Cancelled'
