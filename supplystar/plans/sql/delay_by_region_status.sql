SELECT l.order_region, s.delivery_status_name, count(*) AS orders,
       avg(f.shipping_days_variance) AS mean_variance, CAST(max(f.shipping_days_variance) AS INTEGER) AS max_variance,
       CAST(sum(f.days_for_shipment_scheduled) AS BIGINT) AS scheduled_days
FROM fct_shipping_orders AS f
LEFT JOIN dim_location AS l ON f.location_key = l.location_id
LEFT JOIN dim_delivery_status AS s ON f.delivery_status_id = s.delivery_status_id
GROUP BY l.order_region, s.delivery_status_name
