SELECT md5(coalesce(order_status, '_dbt_utils_surrogate_key_null_')) AS order_status_key,
       order_status AS order_status_name
FROM (SELECT DISTINCT order_status FROM core_orders) AS statuses
