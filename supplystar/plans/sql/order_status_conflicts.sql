WITH r AS (SELECT * FROM staging WHERE order_id IS NOT NULL),
     v AS (SELECT order_id, count(*) AS header_versions
           FROM (SELECT DISTINCT order_id, order_customer_id, order_date, order_status, payment_type, order_zipcode,
                        order_city, order_state, order_country, order_region, market, latitude, longitude FROM r) AS h
           GROUP BY order_id HAVING count(*) > 1),
     s AS (SELECT order_id, string_agg(order_status, '|' ORDER BY order_status) AS statuses
           FROM (SELECT DISTINCT order_id, order_status FROM r WHERE order_status IS NOT NULL) AS t GROUP BY order_id),
     i AS (SELECT order_id, count(*) AS items FROM r GROUP BY order_id)
SELECT v.order_id, v.header_versions, coalesce(s.statuses, '') AS statuses, i.items
FROM v LEFT JOIN s ON v.order_id = s.order_id JOIN i ON v.order_id = i.order_id
