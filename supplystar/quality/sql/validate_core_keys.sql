SELECT 'core_keys' AS suite, 'departments' AS table_name, 'unique' AS check_name, 'department_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT department_id AS k, count(*) AS n FROM core_departments GROUP BY department_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'departments' AS table_name, 'not_null' AS check_name, 'department_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE department_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE department_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE department_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_departments
UNION ALL
SELECT 'core_keys' AS suite, 'categories' AS table_name, 'unique' AS check_name, 'category_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT category_id AS k, count(*) AS n FROM core_categories GROUP BY category_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'categories' AS table_name, 'not_null' AS check_name, 'category_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE category_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE category_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE category_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_categories
UNION ALL
SELECT 'core_keys' AS suite, 'products' AS table_name, 'unique' AS check_name, 'product_card_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT product_card_id AS k, count(*) AS n FROM core_products GROUP BY product_card_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'products' AS table_name, 'not_null' AS check_name, 'product_card_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE product_card_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE product_card_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE product_card_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_products
UNION ALL
SELECT 'core_keys' AS suite, 'customers' AS table_name, 'unique' AS check_name, 'customer_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT customer_id AS k, count(*) AS n FROM core_customers GROUP BY customer_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'customers' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE customer_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_customers
UNION ALL
SELECT 'core_keys' AS suite, 'location' AS table_name, 'unique' AS check_name, 'location_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT location_id AS k, count(*) AS n FROM core_location GROUP BY location_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'location' AS table_name, 'not_null' AS check_name, 'location_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE location_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE location_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE location_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_location
UNION ALL
SELECT 'core_keys' AS suite, 'shipping_mode' AS table_name, 'unique' AS check_name, 'shipping_mode_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT shipping_mode_id AS k, count(*) AS n FROM core_shipping_mode GROUP BY shipping_mode_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'shipping_mode' AS table_name, 'not_null' AS check_name, 'shipping_mode_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE shipping_mode_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE shipping_mode_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE shipping_mode_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_shipping_mode
UNION ALL
SELECT 'core_keys' AS suite, 'delivery_status' AS table_name, 'unique' AS check_name, 'delivery_status_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT delivery_status_id AS k, count(*) AS n FROM core_delivery_status GROUP BY delivery_status_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'delivery_status' AS table_name, 'not_null' AS check_name, 'delivery_status_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE delivery_status_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE delivery_status_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE delivery_status_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_delivery_status
UNION ALL
SELECT 'core_keys' AS suite, 'orders' AS table_name, 'unique' AS check_name, 'order_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT order_id AS k, count(*) AS n FROM core_orders GROUP BY order_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'orders' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_orders
UNION ALL
SELECT 'core_keys' AS suite, 'shipping' AS table_name, 'unique' AS check_name, 'order_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT order_id AS k, count(*) AS n FROM core_shipping GROUP BY order_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'shipping' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_shipping
UNION ALL
SELECT 'core_keys' AS suite, 'order_items' AS table_name, 'unique' AS check_name, 'order_item_id' AS column_name,
       coalesce(sum(n), 0) AS element_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * count(*) FILTER (WHERE k IS NOT NULL AND n > 1) / coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) END AS unexpected_percent, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM (SELECT order_item_id AS k, count(*) AS n FROM core_order_items GROUP BY order_item_id) AS g
UNION ALL
SELECT 'core_keys' AS suite, 'order_items' AS table_name, 'not_null' AS check_name, 'order_item_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_item_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_item_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_order_items
UNION ALL
SELECT 'core_keys' AS suite, 'categories' AS table_name, 'not_null' AS check_name, 'department_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE department_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE department_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE department_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_categories
UNION ALL
SELECT 'core_keys' AS suite, 'products' AS table_name, 'not_null' AS check_name, 'category_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE category_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE category_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE category_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_products
UNION ALL
SELECT 'core_keys' AS suite, 'orders' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE customer_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_orders
UNION ALL
SELECT 'core_keys' AS suite, 'orders' AS table_name, 'not_null' AS check_name, 'location_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE location_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE location_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE location_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_orders
UNION ALL
SELECT 'core_keys' AS suite, 'order_items' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_order_items
UNION ALL
SELECT 'core_keys' AS suite, 'order_items' AS table_name, 'not_null' AS check_name, 'product_card_id' AS column_name,
       count(*) AS element_count, count(*) AS evaluated_count, count(*) FILTER (WHERE product_card_id IS NULL) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE product_card_id IS NULL) / count(*) END AS unexpected_percent, count(*) FILTER (WHERE product_card_id IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_order_items
UNION ALL
SELECT 'core_keys' AS suite, 'categories' AS table_name, 'relationship' AS check_name, 'department_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.department_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.department_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.department_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.department_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.department_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.department_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_categories AS c LEFT JOIN (SELECT DISTINCT department_id AS k FROM core_departments WHERE department_id IS NOT NULL) AS p ON c.department_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'products' AS table_name, 'relationship' AS check_name, 'category_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.category_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.category_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.category_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.category_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.category_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.category_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_products AS c LEFT JOIN (SELECT DISTINCT category_id AS k FROM core_categories WHERE category_id IS NOT NULL) AS p ON c.category_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'orders' AS table_name, 'relationship' AS check_name, 'customer_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.customer_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.customer_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.customer_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.customer_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.customer_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.customer_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_orders AS c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM core_customers WHERE customer_id IS NOT NULL) AS p ON c.customer_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'orders' AS table_name, 'relationship' AS check_name, 'location_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.location_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.location_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.location_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.location_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.location_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.location_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_orders AS c LEFT JOIN (SELECT DISTINCT location_id AS k FROM core_location WHERE location_id IS NOT NULL) AS p ON c.location_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'shipping' AS table_name, 'relationship' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.order_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.order_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.order_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_shipping AS c LEFT JOIN (SELECT DISTINCT order_id AS k FROM core_orders WHERE order_id IS NOT NULL) AS p ON c.order_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'shipping' AS table_name, 'relationship' AS check_name, 'shipping_mode_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.shipping_mode_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.shipping_mode_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.shipping_mode_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.shipping_mode_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.shipping_mode_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.shipping_mode_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_shipping AS c LEFT JOIN (SELECT DISTINCT shipping_mode_id AS k FROM core_shipping_mode WHERE shipping_mode_id IS NOT NULL) AS p ON c.shipping_mode_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'shipping' AS table_name, 'relationship' AS check_name, 'delivery_status_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.delivery_status_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.delivery_status_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.delivery_status_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.delivery_status_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.delivery_status_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.delivery_status_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_shipping AS c LEFT JOIN (SELECT DISTINCT delivery_status_id AS k FROM core_delivery_status WHERE delivery_status_id IS NOT NULL) AS p ON c.delivery_status_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'order_items' AS table_name, 'relationship' AS check_name, 'order_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.order_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.order_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.order_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.order_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_order_items AS c LEFT JOIN (SELECT DISTINCT order_id AS k FROM core_orders WHERE order_id IS NOT NULL) AS p ON c.order_id = p.k
UNION ALL
SELECT 'core_keys' AS suite, 'order_items' AS table_name, 'relationship' AS check_name, 'product_card_id' AS column_name,
       count(*) AS element_count, count(*) FILTER (WHERE c.product_card_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE c.product_card_id IS NOT NULL AND p.k IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE c.product_card_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE c.product_card_id IS NOT NULL AND p.k IS NULL) / count(*) FILTER (WHERE c.product_card_id IS NOT NULL) END AS unexpected_percent, count(*) FILTER (WHERE c.product_card_id IS NOT NULL AND p.k IS NULL) = 0 AS success, CAST(NULL AS VARCHAR) AS error
FROM core_order_items AS c LEFT JOIN (SELECT DISTINCT product_card_id AS k FROM core_products WHERE product_card_id IS NOT NULL) AS p ON c.product_card_id = p.k
