SELECT 'relationship' AS check_name, 'order_customer_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE s.order_customer_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE s.order_customer_id IS NOT NULL AND par.p IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE s.order_customer_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE s.order_customer_id IS NOT NULL AND par.p IS NULL) / count(*) FILTER (WHERE s.order_customer_id IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE s.order_customer_id IS NOT NULL AND par.p IS NULL) = 0 AS success
FROM staging AS s LEFT JOIN (SELECT DISTINCT customer_id AS p FROM staging WHERE customer_id IS NOT NULL) AS par ON s.order_customer_id = par.p
UNION ALL
SELECT 'relationship' AS check_name, 'order_item_cardprod_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE s.order_item_cardprod_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE s.order_item_cardprod_id IS NOT NULL AND par.p IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE s.order_item_cardprod_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE s.order_item_cardprod_id IS NOT NULL AND par.p IS NULL) / count(*) FILTER (WHERE s.order_item_cardprod_id IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE s.order_item_cardprod_id IS NOT NULL AND par.p IS NULL) = 0 AS success
FROM staging AS s LEFT JOIN (SELECT DISTINCT product_card_id AS p FROM staging WHERE product_card_id IS NOT NULL) AS par ON s.order_item_cardprod_id = par.p
UNION ALL
SELECT 'relationship' AS check_name, 'product_category_id' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE s.product_category_id IS NOT NULL) AS evaluated_count, count(*) FILTER (WHERE s.product_category_id IS NOT NULL AND par.p IS NULL) AS unexpected_count,
       CASE WHEN count(*) FILTER (WHERE s.product_category_id IS NOT NULL) > 0 THEN 100.0 * count(*) FILTER (WHERE s.product_category_id IS NOT NULL AND par.p IS NULL) / count(*) FILTER (WHERE s.product_category_id IS NOT NULL) END AS unexpected_percent,
       count(*) FILTER (WHERE s.product_category_id IS NOT NULL AND par.p IS NULL) = 0 AS success
FROM staging AS s LEFT JOIN (SELECT DISTINCT category_id AS p FROM staging WHERE category_id IS NOT NULL) AS par ON s.product_category_id = par.p
