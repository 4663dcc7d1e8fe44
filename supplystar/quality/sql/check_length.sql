SELECT 'length' AS check_name, 'product_description' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE product_description IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE length(product_description) < 100) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE product_description IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE length(product_description) < 100) / count(*) FILTER (WHERE product_description IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE length(product_description) < 100) = 0 AS success
FROM order_lines
