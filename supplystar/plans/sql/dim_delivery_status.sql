SELECT delivery_status_id, delivery_status_name FROM core_delivery_status
