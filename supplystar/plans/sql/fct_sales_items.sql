SELECT i.order_item_id, i.order_id, d.date_key AS order_date_key, i.product_card_id AS product_key,
       o.customer_id AS customer_key, o.location_id AS location_key, s.order_status_key,
       i.sales, i.order_item_quantity, i.order_item_discount, i.order_item_total, i.benefit_per_order,
       i.order_profit_per_order, i.order_item_profit_ratio
FROM core_order_items AS i
LEFT JOIN core_orders AS o ON i.order_id = o.order_id
LEFT JOIN dim_date AS d ON CAST(o.order_date AS DATE) = d.full_date
LEFT JOIN dim_order_status AS s ON o.order_status = s.order_status_name
