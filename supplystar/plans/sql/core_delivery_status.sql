SELECT md5(delivery_status) AS delivery_status_id, delivery_status AS delivery_status_name
FROM (SELECT DISTINCT delivery_status FROM staging WHERE delivery_status IS NOT NULL) AS statuses
