SELECT md5(concat_ws('-',
         coalesce(regexp_replace(CAST(order_zipcode AS VARCHAR), '\.0$', ''), 'NULL_ZIP'),
         coalesce(order_city, 'NULL_CITY'), coalesce(order_state, 'NULL_STATE'),
         coalesce(order_country, 'NULL_COUNTRY'), coalesce(order_region, 'NULL_REGION'),
         coalesce(market, 'NULL_MARKET'),
         coalesce(regexp_replace(CAST(latitude AS VARCHAR), '\.0$', ''), 'NULL_LAT'),
         coalesce(regexp_replace(CAST(longitude AS VARCHAR), '\.0$', ''), 'NULL_LONG'))) AS location_id,
       order_zipcode, order_city, order_state, order_country, order_region, market, latitude, longitude
FROM (SELECT DISTINCT order_zipcode, order_city, order_state, order_country, order_region, market, latitude, longitude
      FROM staging) AS places
