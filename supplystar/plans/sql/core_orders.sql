SELECT h.order_id, h.customer_id, h.order_date, h.order_status, h.transaction_type, l.location_id
FROM (SELECT DISTINCT order_id, order_customer_id AS customer_id, order_date, order_status,
             payment_type AS transaction_type,
             md5(concat_ws('-',
                 coalesce(regexp_replace(CAST(order_zipcode AS VARCHAR), '\.0$', ''), 'NULL_ZIP'),
                 coalesce(order_city, 'NULL_CITY'), coalesce(order_state, 'NULL_STATE'),
                 coalesce(order_country, 'NULL_COUNTRY'), coalesce(order_region, 'NULL_REGION'),
                 coalesce(market, 'NULL_MARKET'),
                 coalesce(regexp_replace(CAST(latitude AS VARCHAR), '\.0$', ''), 'NULL_LAT'),
                 coalesce(regexp_replace(CAST(longitude AS VARCHAR), '\.0$', ''), 'NULL_LONG'))) AS location_hash
      FROM staging WHERE order_id IS NOT NULL) AS h
LEFT JOIN core_location AS l ON h.location_hash = l.location_id
