SELECT 'mart_keys' AS suite, 'dim_customer' AS table_name, 'unique' AS check_name, 'customer_key' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT customer_key AS k, count(*) AS n FROM dim_customer GROUP BY customer_key) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_customer' AS table_name, 'not_null' AS check_name, 'customer_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE customer_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE customer_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_customer
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_product' AS table_name, 'unique' AS check_name, 'product_key' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT product_key AS k, count(*) AS n FROM dim_product GROUP BY product_key) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_product' AS table_name, 'not_null' AS check_name, 'product_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE product_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE product_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE product_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_product
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_location' AS table_name, 'unique' AS check_name, 'location_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT location_id AS k, count(*) AS n FROM dim_location GROUP BY location_id) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_location' AS table_name, 'not_null' AS check_name, 'location_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE location_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE location_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE location_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_location
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_date' AS table_name, 'unique' AS check_name, 'date_key' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT date_key AS k, count(*) AS n FROM dim_date GROUP BY date_key) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_date' AS table_name, 'not_null' AS check_name, 'date_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE date_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE date_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE date_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_date
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_order_status' AS table_name, 'unique' AS check_name, 'order_status_key' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT order_status_key AS k, count(*) AS n FROM dim_order_status GROUP BY order_status_key) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_order_status' AS table_name, 'not_null' AS check_name, 'order_status_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_status_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_status_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_status_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_order_status
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_shipping_mode' AS table_name, 'unique' AS check_name, 'shipping_mode_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT shipping_mode_id AS k, count(*) AS n FROM dim_shipping_mode GROUP BY shipping_mode_id) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_shipping_mode' AS table_name, 'not_null' AS check_name, 'shipping_mode_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE shipping_mode_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE shipping_mode_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE shipping_mode_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_shipping_mode
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_delivery_status' AS table_name, 'unique' AS check_name, 'delivery_status_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT delivery_status_id AS k, count(*) AS n FROM dim_delivery_status GROUP BY delivery_status_id) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'dim_delivery_status' AS table_name, 'not_null' AS check_name, 'delivery_status_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE delivery_status_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE delivery_status_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE delivery_status_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM dim_delivery_status
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'unique' AS check_name, 'order_item_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT order_item_id AS k, count(*) AS n FROM fct_sales_items GROUP BY order_item_id) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'not_null' AS check_name, 'order_item_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_item_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_item_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_shipping_orders' AS table_name, 'unique' AS check_name, 'order_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT order_id AS k, count(*) AS n FROM fct_shipping_orders GROUP BY order_id) AS g
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_shipping_orders' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_shipping_orders
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'not_null' AS check_name, 'order_date_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_date_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_date_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_date_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'not_null' AS check_name, 'product_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE product_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE product_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE product_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'not_null' AS check_name, 'customer_key' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE customer_key IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_key IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE customer_key IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'relationship' AS check_name, 'order_date_key' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.order_date_key IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.order_date_key IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.order_date_key IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.order_date_key IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.order_date_key IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.order_date_key IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items AS c LEFT JOIN (SELECT DISTINCT date_key AS k FROM dim_date WHERE date_key IS NOT NULL) AS p ON c.order_date_key = p.k
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'relationship' AS check_name, 'product_key' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.product_key IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.product_key IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.product_key IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.product_key IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.product_key IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.product_key IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items AS c LEFT JOIN (SELECT DISTINCT product_key AS k FROM dim_product WHERE product_key IS NOT NULL) AS p ON c.product_key = p.k
UNION ALL
SELECT 'mart_keys' AS suite, 'fct_sales_items' AS table_name, 'relationship' AS check_name, 'customer_key' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.customer_key IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.customer_key IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.customer_key IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.customer_key IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.customer_key IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.customer_key IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM fct_sales_items AS c LEFT JOIN (SELECT DISTINCT customer_key AS k FROM dim_customer WHERE customer_key IS NOT NULL) AS p ON c.customer_key = p.k
