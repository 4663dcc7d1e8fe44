SELECT 'pair_order' AS check_name, 'shipping_date' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE shipping_date IS NOT NULL OR order_date IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE shipping_date < order_date) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE shipping_date IS NOT NULL OR order_date IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE shipping_date < order_date) / count(*) FILTER (WHERE shipping_date IS NOT NULL OR order_date IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE shipping_date < order_date) = 0 AS success
FROM staging
