SELECT 'unique_rows' AS check_name, 'order_item_id' AS column_name, sum(n) AS element_count,
       coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) AS evaluated_count, coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS unexpected_count,
       CASE WHEN coalesce(sum(n) FILTER (WHERE k IS NOT NULL), 0) > 0 THEN 100.0 * coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) / sum(n) FILTER (WHERE k IS NOT NULL) END AS unexpected_percent,
       coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) = 0 AS success
FROM (SELECT order_item_id AS k, count(*) AS n FROM staging GROUP BY order_item_id) AS g
