SELECT 'not_null' AS check_name, 'payment_type' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE payment_type IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE payment_type IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'days_for_shipping_real' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE days_for_shipping_real IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE days_for_shipping_real IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE days_for_shipping_real IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'days_for_shipment_scheduled' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE days_for_shipment_scheduled IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE days_for_shipment_scheduled IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE days_for_shipment_scheduled IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'benefit_per_order' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE benefit_per_order IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE benefit_per_order IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE benefit_per_order IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'sales_per_customer' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE sales_per_customer IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE sales_per_customer IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE sales_per_customer IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'delivery_status' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE delivery_status IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE delivery_status IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE delivery_status IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'late_delivery_risk' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE late_delivery_risk IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE late_delivery_risk IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE late_delivery_risk IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'category_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE category_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE category_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE category_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'category_name' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE category_name IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE category_name IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE category_name IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_city' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_city IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_city IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_country' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_country IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_country IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_country IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_email' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_email IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_email IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_email IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_fname' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_fname IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_fname IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_fname IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_lname' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_lname IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_lname IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_lname IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_password' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_password IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_password IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_password IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_segment' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_segment IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_segment IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_segment IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_state' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_state IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_state IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_street' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_street IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_street IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_street IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'customer_zipcode' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE customer_zipcode IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_zipcode IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE customer_zipcode IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'department_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE department_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE department_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE department_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'department_name' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE department_name IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE department_name IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE department_name IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'latitude' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE latitude IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE latitude IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE latitude IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'longitude' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE longitude IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE longitude IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE longitude IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'market' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE market IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE market IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE market IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_city' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_city IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_city IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_city IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_country' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_country IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_country IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_country IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_customer_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_customer_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_customer_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_customer_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_date' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_date IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_date IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_date IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_cardprod_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_cardprod_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_cardprod_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_cardprod_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_discount' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_discount IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_discount IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_discount IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_discount_rate' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_discount_rate IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_discount_rate IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_discount_rate IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_product_price' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_product_price IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_product_price IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_product_price IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_profit_ratio' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_profit_ratio IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_profit_ratio IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_profit_ratio IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_quantity' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_quantity IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_quantity IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_quantity IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'sales' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE sales IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE sales IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE sales IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_item_total' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_item_total IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_total IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_total IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_profit_per_order' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_profit_per_order IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_profit_per_order IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_profit_per_order IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_region' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_region IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_region IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_region IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_state' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_state IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_state IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_state IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_status' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_status IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_status IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'order_zipcode' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE order_zipcode IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE order_zipcode IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE order_zipcode IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_card_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_card_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_card_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_card_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_category_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_category_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_category_id IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_category_id IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_description' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_description IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_description IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_description IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_image' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_image IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_image IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_image IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_name' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_name IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_name IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_name IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_price' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_price IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_price IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_price IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'product_status' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE product_status IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE product_status IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE product_status IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'shipping_date' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE shipping_date IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE shipping_date IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE shipping_date IS NULL) = 0 AS success
FROM staging
UNION ALL
SELECT 'not_null' AS check_name, 'shipping_mode' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE TRUE) AS evaluated_count, count(*) FILTER (WHERE shipping_mode IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE TRUE) > 0 THEN 100.0 * count(*) FILTER (WHERE shipping_mode IS NULL) / count(*) FILTER (WHERE TRUE) END AS unexpected_percent,
       count(*) FILTER (WHERE shipping_mode IS NULL) = 0 AS success
FROM staging
