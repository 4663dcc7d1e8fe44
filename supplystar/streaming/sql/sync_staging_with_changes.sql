WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, lsn) AS copy FROM line_changes
    ) AS numbered WHERE copy = 1
)
, latest AS (
    SELECT order_item_id AS item, last(op ORDER BY lsn, change_id) AS op, last(after ORDER BY lsn, change_id) AS after
    FROM firsts GROUP BY order_item_id
)
SELECT payment_type,
       days_for_shipping_real,
       days_for_shipment_scheduled,
       benefit_per_order,
       sales_per_customer,
       CASE WHEN latest.item IS NULL THEN staging.delivery_status ELSE latest.after.delivery_status END AS delivery_status,
       CASE WHEN latest.item IS NULL THEN staging.late_delivery_risk ELSE CAST(latest.after.late_delivery_risk AS SMALLINT) END AS late_delivery_risk,
       category_id,
       category_name,
       customer_city,
       customer_country,
       customer_email,
       customer_fname,
       customer_id,
       customer_lname,
       customer_password,
       customer_segment,
       customer_state,
       customer_street,
       customer_zipcode,
       department_id,
       department_name,
       latitude,
       longitude,
       market,
       order_city,
       order_country,
       order_customer_id,
       order_date,
       CASE WHEN latest.item IS NULL THEN staging.order_id ELSE latest.after.order_id END AS order_id,
       order_item_cardprod_id,
       order_item_discount,
       order_item_discount_rate,
       coalesce(order_item_id, latest.item) AS order_item_id,
       order_item_product_price,
       order_item_profit_ratio,
       CASE WHEN latest.item IS NULL THEN staging.order_item_quantity ELSE latest.after.order_item_quantity END AS order_item_quantity,
       CASE WHEN latest.item IS NULL THEN staging.sales ELSE CAST(latest.after.sales AS DECIMAL(10, 5)) END AS sales,
       CASE WHEN latest.item IS NULL THEN staging.order_item_total ELSE CAST(latest.after.order_item_total AS DECIMAL(10, 5)) END AS order_item_total,
       order_profit_per_order,
       order_region,
       order_state,
       CASE WHEN latest.item IS NULL THEN staging.order_status ELSE latest.after.order_status END AS order_status,
       order_zipcode,
       product_card_id,
       product_category_id,
       product_description,
       product_image,
       product_name,
       product_price,
       product_status,
       CASE WHEN latest.item IS NULL THEN staging.shipping_date ELSE latest.after.shipping_date END AS shipping_date,
       shipping_mode
FROM staging FULL JOIN latest ON order_item_id = latest.item
WHERE latest.item IS NULL OR latest.op <> 'd'
