SELECT order_item_discount_rate, count(*) AS items, CAST(sum(sales) AS DECIMAL(20,5)) AS sales,
       CAST(sum(order_item_discount) AS DECIMAL(20,5)) AS discount, CAST(sum(order_profit_per_order) AS DECIMAL(20,5)) AS profit,
       CASE WHEN sum(order_item_total) <> 0
            THEN CAST(sum(order_profit_per_order) AS DOUBLE) / CAST(sum(order_item_total) AS DOUBLE) END AS margin
FROM core_order_items GROUP BY order_item_discount_rate
