SELECT s.order_id, od.date_key AS order_date_key, sd.date_key AS shipping_date_key,
       o.customer_id AS customer_key, o.location_id AS location_key, st.order_status_key,
       s.shipping_mode_id, s.delivery_status_id, s.days_for_shipment_scheduled, s.days_for_shipping_real,
       CAST(s.days_for_shipping_real - s.days_for_shipment_scheduled AS INTEGER) AS shipping_days_variance,
       s.late_delivery_risk, CAST(1 AS INTEGER) AS order_count
FROM core_shipping AS s
LEFT JOIN core_orders AS o ON s.order_id = o.order_id
LEFT JOIN dim_date AS od ON CAST(o.order_date AS DATE) = od.full_date
LEFT JOIN dim_date AS sd ON CAST(s.shipping_date AS DATE) = sd.full_date
LEFT JOIN dim_order_status AS st ON o.order_status = st.order_status_name
