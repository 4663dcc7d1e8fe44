SELECT md5(shipping_mode) AS shipping_mode_id, shipping_mode AS shipping_mode_name
FROM (SELECT DISTINCT shipping_mode FROM staging WHERE shipping_mode IS NOT NULL) AS modes
