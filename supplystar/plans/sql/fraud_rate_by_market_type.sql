SELECT l.market, o.transaction_type, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.order_id) FILTER (WHERE o.order_status = 'SUSPECTED_FRAUD') AS fraud_orders,
       CAST(count(DISTINCT o.order_id) FILTER (WHERE o.order_status = 'SUSPECTED_FRAUD') AS DOUBLE) / count(DISTINCT o.order_id) AS fraud_rate
FROM core_orders AS o LEFT JOIN core_location AS l ON o.location_id = l.location_id
GROUP BY l.market, o.transaction_type
