SELECT 'order_date_key' AS key_column, count(*) AS rows, count(*) FILTER (WHERE f.order_date_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.order_date_key IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM fct_sales_items AS f LEFT JOIN (SELECT DISTINCT date_key AS k FROM dim_date WHERE date_key IS NOT NULL) AS d ON f.order_date_key = d.k
UNION ALL
SELECT 'product_key' AS key_column, count(*) AS rows, count(*) FILTER (WHERE f.product_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.product_key IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM fct_sales_items AS f LEFT JOIN (SELECT DISTINCT product_key AS k FROM dim_product WHERE product_key IS NOT NULL) AS d ON f.product_key = d.k
UNION ALL
SELECT 'customer_key' AS key_column, count(*) AS rows, count(*) FILTER (WHERE f.customer_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.customer_key IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM fct_sales_items AS f LEFT JOIN (SELECT DISTINCT customer_key AS k FROM dim_customer WHERE customer_key IS NOT NULL) AS d ON f.customer_key = d.k
UNION ALL
SELECT 'location_key' AS key_column, count(*) AS rows, count(*) FILTER (WHERE f.location_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.location_key IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM fct_sales_items AS f LEFT JOIN (SELECT DISTINCT location_id AS k FROM dim_location WHERE location_id IS NOT NULL) AS d ON f.location_key = d.k
UNION ALL
SELECT 'order_status_key' AS key_column, count(*) AS rows, count(*) FILTER (WHERE f.order_status_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.order_status_key IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM fct_sales_items AS f LEFT JOIN (SELECT DISTINCT order_status_key AS k FROM dim_order_status WHERE order_status_key IS NOT NULL) AS d ON f.order_status_key = d.k
