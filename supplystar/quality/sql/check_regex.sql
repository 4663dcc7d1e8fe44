SELECT 'regex' AS check_name, 'order_date' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_date IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_date IS NOT NULL AND NOT regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_date IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_date IS NOT NULL AND NOT regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')) / count(*) FILTER (WHERE order_date IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_date IS NOT NULL AND NOT regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')) = 0 AS success
FROM order_lines
