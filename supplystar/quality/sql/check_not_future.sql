SELECT 'not_future' AS check_name, 'order_date' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE order_date IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE order_date > TIMESTAMP '2025-01-01 00:00:00') AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE order_date IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE order_date > TIMESTAMP '2025-01-01 00:00:00') / count(*) FILTER (WHERE order_date IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE order_date > TIMESTAMP '2025-01-01 00:00:00') = 0 AS success
FROM staging
