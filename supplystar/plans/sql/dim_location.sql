SELECT location_id, order_zipcode, order_city, order_state, order_country, order_region, market, latitude, longitude
FROM core_location
