SELECT l.market, d.year, d.month_number, count(*) AS items, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.sales) AS DECIMAL(20,5)) AS sales, CAST(sum(f.order_item_total) AS DECIMAL(20,5)) AS total,
       CAST(sum(f.order_profit_per_order) AS DECIMAL(20,5)) AS profit
FROM fct_sales_items AS f
LEFT JOIN dim_location AS l ON f.location_key = l.location_id
LEFT JOIN dim_date AS d ON f.order_date_key = d.date_key
GROUP BY l.market, d.year, d.month_number
