SELECT shipping_mode_id, shipping_mode_name FROM core_shipping_mode
