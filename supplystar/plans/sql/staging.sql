-- Typed staging over the raw order-item export (DuckDB dialect).
SELECT
    payment_type,
    CAST(days_for_shipping_real AS INTEGER) AS days_for_shipping_real,
    CAST(days_for_shipment_scheduled AS INTEGER) AS days_for_shipment_scheduled,
    CAST(CAST(benefit_per_order AS VARCHAR) AS DECIMAL(10,5)) AS benefit_per_order,
    CAST(CAST(sales_per_customer AS VARCHAR) AS DECIMAL(10,5)) AS sales_per_customer,
    delivery_status,
    CAST(late_delivery_risk AS SMALLINT) AS late_delivery_risk,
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
    CAST(latitude AS DOUBLE) AS latitude,
    CAST(longitude AS DOUBLE) AS longitude,
    market,
    order_city,
    order_country,
    order_customer_id,
    CASE WHEN order_date LIKE '%/%' THEN strptime(order_date, '%m/%d/%Y %H:%M') ELSE CAST(order_date AS TIMESTAMP) END AS order_date,
    order_id,
    order_item_cardprod_id,
    CAST(CAST(order_item_discount AS VARCHAR) AS DECIMAL(10,5)) AS order_item_discount,
    CAST(CAST(order_item_discount_rate AS VARCHAR) AS DECIMAL(3,2)) AS order_item_discount_rate,
    order_item_id,
    CAST(CAST(order_item_product_price AS VARCHAR) AS DECIMAL(10,5)) AS order_item_product_price,
    CAST(CAST(order_item_profit_ratio AS VARCHAR) AS DECIMAL(5,4)) AS order_item_profit_ratio,
    CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
    CAST(CAST(sales AS VARCHAR) AS DECIMAL(10,5)) AS sales,
    CAST(CAST(order_item_total AS VARCHAR) AS DECIMAL(10,5)) AS order_item_total,
    CAST(CAST(order_profit_per_order AS VARCHAR) AS DECIMAL(10,5)) AS order_profit_per_order,
    order_region,
    order_state,
    order_status,
    order_zipcode,
    product_card_id,
    product_category_id,
    product_description,
    product_image,
    product_name,
    CAST(CAST(product_price AS VARCHAR) AS DECIMAL(10,5)) AS product_price,
    CAST(product_status AS SMALLINT) AS product_status,
    CASE WHEN shipping_date LIKE '%/%' THEN strptime(shipping_date, '%m/%d/%Y %H:%M') ELSE CAST(shipping_date AS TIMESTAMP) END AS shipping_date,
    shipping_mode
FROM order_lines
