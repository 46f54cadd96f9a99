SELECT DISTINCT p.order_id, p.id AS payment_id, order_date, payment_date,
       (epoch_us(payment_date) - epoch_us(order_date)) // 1000000 AS seconds_to_pay
FROM shop_orders o
JOIN payments p ON p.order_id = o.id
WHERE lower(tidy(p.status)) = 'success'
  AND payment_date BETWEEN order_date AND order_date + INTERVAL 72 HOUR
