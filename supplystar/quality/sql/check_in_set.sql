SELECT 'in_set' AS check_name, 'order_status' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_status IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'order_status'), CAST(order_status AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_status IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'order_status'), CAST(order_status AS VARCHAR))) / count(*) FILTER (WHERE order_status IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'order_status'), CAST(order_status AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'payment_type' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE payment_type IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE payment_type IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'payment_type'), CAST(payment_type AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE payment_type IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE payment_type IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'payment_type'), CAST(payment_type AS VARCHAR))) / count(*) FILTER (WHERE payment_type IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE payment_type IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'payment_type'), CAST(payment_type AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'shipping_mode' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE shipping_mode IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE shipping_mode IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'shipping_mode'), CAST(shipping_mode AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE shipping_mode IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE shipping_mode IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'shipping_mode'), CAST(shipping_mode AS VARCHAR))) / count(*) FILTER (WHERE shipping_mode IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE shipping_mode IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'shipping_mode'), CAST(shipping_mode AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'delivery_status' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE delivery_status IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE delivery_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'delivery_status'), CAST(delivery_status AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE delivery_status IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE delivery_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'delivery_status'), CAST(delivery_status AS VARCHAR))) / count(*) FILTER (WHERE delivery_status IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE delivery_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'delivery_status'), CAST(delivery_status AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'market' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE market IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE market IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'market'), CAST(market AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE market IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE market IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'market'), CAST(market AS VARCHAR))) / count(*) FILTER (WHERE market IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE market IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'market'), CAST(market AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'customer_segment' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE customer_segment IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE customer_segment IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'customer_segment'), CAST(customer_segment AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE customer_segment IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_segment IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'customer_segment'), CAST(customer_segment AS VARCHAR))) / count(*) FILTER (WHERE customer_segment IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_segment IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'customer_segment'), CAST(customer_segment AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'late_delivery_risk' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE late_delivery_risk IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE late_delivery_risk IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'late_delivery_risk'), CAST(late_delivery_risk AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE late_delivery_risk IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE late_delivery_risk IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'late_delivery_risk'), CAST(late_delivery_risk AS VARCHAR))) / count(*) FILTER (WHERE late_delivery_risk IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE late_delivery_risk IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'late_delivery_risk'), CAST(late_delivery_risk AS VARCHAR))) = 0 AS success
FROM staging
UNION ALL
SELECT 'in_set' AS check_name, 'product_status' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE product_status IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE product_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'product_status'), CAST(product_status AS VARCHAR))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE product_status IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE product_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'product_status'), CAST(product_status AS VARCHAR))) / count(*) FILTER (WHERE product_status IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE product_status IS NOT NULL AND NOT list_contains((SELECT value_set FROM expectation_rules WHERE check_type = 'in_set' AND column_name = 'product_status'), CAST(product_status AS VARCHAR))) = 0 AS success
FROM staging
