SELECT m.shipping_mode_name, count(*) AS orders,
       count(*) FILTER (WHERE f.late_delivery_risk = 1) AS late_orders,
       CAST(count(*) FILTER (WHERE f.late_delivery_risk = 1) AS DOUBLE) / count(*) AS late_rate,
       avg(f.shipping_days_variance) AS mean_variance
FROM fct_shipping_orders AS f
LEFT JOIN dim_shipping_mode AS m ON f.shipping_mode_id = m.shipping_mode_id
GROUP BY m.shipping_mode_name
