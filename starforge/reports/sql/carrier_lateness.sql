SELECT carrier_name, shipped_date_key // 100 AS month_key, count(*) AS shipment_count,
       count(days_late) AS measured_count, count(*) FILTER (days_late > 0) AS late_count,
       late_count / nullif(measured_count, 0) AS late_rate, avg(days_to_ship) AS avg_days_to_ship,
       avg(days_to_deliver) AS avg_days_to_deliver, max(days_late) AS max_days_late
FROM fact_shipment_load
WHERE shipped_date_key IS NOT NULL
GROUP BY carrier_name, month_key
