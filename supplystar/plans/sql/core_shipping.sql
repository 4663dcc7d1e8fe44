SELECT s.order_id, s.shipping_date, s.days_for_shipment_scheduled, s.days_for_shipping_real, s.late_delivery_risk,
       m.shipping_mode_id, d.delivery_status_id
FROM (SELECT DISTINCT order_id, shipping_date, days_for_shipment_scheduled, days_for_shipping_real,
             late_delivery_risk, shipping_mode, delivery_status
      FROM staging WHERE order_id IS NOT NULL) AS s
LEFT JOIN core_shipping_mode AS m ON s.shipping_mode = m.shipping_mode_name
LEFT JOIN core_delivery_status AS d ON s.delivery_status = d.delivery_status_name
