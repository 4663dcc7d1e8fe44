SELECT 'between' AS check_name, 'order_item_quantity' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_item_quantity IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_item_quantity IS NOT NULL AND (CAST(order_item_quantity AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_quantity'), '-inf'::DOUBLE) OR CAST(order_item_quantity AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_quantity'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_item_quantity IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_quantity IS NOT NULL AND (CAST(order_item_quantity AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_quantity'), '-inf'::DOUBLE) OR CAST(order_item_quantity AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_quantity'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE order_item_quantity IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_quantity IS NOT NULL AND (CAST(order_item_quantity AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_quantity'), '-inf'::DOUBLE) OR CAST(order_item_quantity AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_quantity'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'product_price' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE product_price IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE product_price IS NOT NULL AND (CAST(product_price AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'product_price'), '-inf'::DOUBLE) OR CAST(product_price AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'product_price'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE product_price IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE product_price IS NOT NULL AND (CAST(product_price AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'product_price'), '-inf'::DOUBLE) OR CAST(product_price AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'product_price'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE product_price IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE product_price IS NOT NULL AND (CAST(product_price AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'product_price'), '-inf'::DOUBLE) OR CAST(product_price AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'product_price'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'sales' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE sales IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE sales IS NOT NULL AND (CAST(sales AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales'), '-inf'::DOUBLE) OR CAST(sales AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE sales IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE sales IS NOT NULL AND (CAST(sales AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales'), '-inf'::DOUBLE) OR CAST(sales AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE sales IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE sales IS NOT NULL AND (CAST(sales AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales'), '-inf'::DOUBLE) OR CAST(sales AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'latitude' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE latitude IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE latitude IS NOT NULL AND (CAST(latitude AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'latitude'), '-inf'::DOUBLE) OR CAST(latitude AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'latitude'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE latitude IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE latitude IS NOT NULL AND (CAST(latitude AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'latitude'), '-inf'::DOUBLE) OR CAST(latitude AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'latitude'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE latitude IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE latitude IS NOT NULL AND (CAST(latitude AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'latitude'), '-inf'::DOUBLE) OR CAST(latitude AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'latitude'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'longitude' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE longitude IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE longitude IS NOT NULL AND (CAST(longitude AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'longitude'), '-inf'::DOUBLE) OR CAST(longitude AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'longitude'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE longitude IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE longitude IS NOT NULL AND (CAST(longitude AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'longitude'), '-inf'::DOUBLE) OR CAST(longitude AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'longitude'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE longitude IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE longitude IS NOT NULL AND (CAST(longitude AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'longitude'), '-inf'::DOUBLE) OR CAST(longitude AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'longitude'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'order_item_discount_rate' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL AND (CAST(order_item_discount_rate AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount_rate'), '-inf'::DOUBLE) OR CAST(order_item_discount_rate AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount_rate'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL AND (CAST(order_item_discount_rate AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount_rate'), '-inf'::DOUBLE) OR CAST(order_item_discount_rate AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount_rate'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL AND (CAST(order_item_discount_rate AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount_rate'), '-inf'::DOUBLE) OR CAST(order_item_discount_rate AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount_rate'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'days_for_shipment_scheduled' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL AND (CAST(days_for_shipment_scheduled AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipment_scheduled'), '-inf'::DOUBLE) OR CAST(days_for_shipment_scheduled AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipment_scheduled'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL AND (CAST(days_for_shipment_scheduled AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipment_scheduled'), '-inf'::DOUBLE) OR CAST(days_for_shipment_scheduled AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipment_scheduled'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL AND (CAST(days_for_shipment_scheduled AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipment_scheduled'), '-inf'::DOUBLE) OR CAST(days_for_shipment_scheduled AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipment_scheduled'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'days_for_shipping_real' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL AND (CAST(days_for_shipping_real AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipping_real'), '-inf'::DOUBLE) OR CAST(days_for_shipping_real AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipping_real'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL AND (CAST(days_for_shipping_real AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipping_real'), '-inf'::DOUBLE) OR CAST(days_for_shipping_real AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipping_real'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL AND (CAST(days_for_shipping_real AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipping_real'), '-inf'::DOUBLE) OR CAST(days_for_shipping_real AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'days_for_shipping_real'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'order_item_product_price' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_item_product_price IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_item_product_price IS NOT NULL AND (CAST(order_item_product_price AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_product_price'), '-inf'::DOUBLE) OR CAST(order_item_product_price AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_product_price'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_item_product_price IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_product_price IS NOT NULL AND (CAST(order_item_product_price AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_product_price'), '-inf'::DOUBLE) OR CAST(order_item_product_price AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_product_price'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE order_item_product_price IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_product_price IS NOT NULL AND (CAST(order_item_product_price AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_product_price'), '-inf'::DOUBLE) OR CAST(order_item_product_price AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_product_price'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'order_item_total' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_item_total IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_item_total IS NOT NULL AND (CAST(order_item_total AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_total'), '-inf'::DOUBLE) OR CAST(order_item_total AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_total'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_item_total IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_total IS NOT NULL AND (CAST(order_item_total AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_total'), '-inf'::DOUBLE) OR CAST(order_item_total AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_total'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE order_item_total IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_total IS NOT NULL AND (CAST(order_item_total AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_total'), '-inf'::DOUBLE) OR CAST(order_item_total AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_total'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'order_item_discount' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_item_discount IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_item_discount IS NOT NULL AND (CAST(order_item_discount AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount'), '-inf'::DOUBLE) OR CAST(order_item_discount AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_item_discount IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_discount IS NOT NULL AND (CAST(order_item_discount AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount'), '-inf'::DOUBLE) OR CAST(order_item_discount AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE order_item_discount IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_item_discount IS NOT NULL AND (CAST(order_item_discount AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount'), '-inf'::DOUBLE) OR CAST(order_item_discount AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'order_item_discount'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
UNION ALL
SELECT 'between' AS check_name, 'sales_per_customer' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE sales_per_customer IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE sales_per_customer IS NOT NULL AND (CAST(sales_per_customer AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales_per_customer'), '-inf'::DOUBLE) OR CAST(sales_per_customer AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales_per_customer'), 'inf'::DOUBLE))) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE sales_per_customer IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE sales_per_customer IS NOT NULL AND (CAST(sales_per_customer AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales_per_customer'), '-inf'::DOUBLE) OR CAST(sales_per_customer AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales_per_customer'), 'inf'::DOUBLE))) / count(*) FILTER (WHERE sales_per_customer IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE sales_per_customer IS NOT NULL AND (CAST(sales_per_customer AS DOUBLE) < coalesce((SELECT min_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales_per_customer'), '-inf'::DOUBLE) OR CAST(sales_per_customer AS DOUBLE) > coalesce((SELECT max_value FROM expectation_rules WHERE check_type = 'between' AND column_name = 'sales_per_customer'), 'inf'::DOUBLE))) = 0 AS success
FROM staging
