SELECT CAST(CASE grouping(department_name, category_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       department_name, category_name, count(*) AS items,
       CAST(sum(sales) AS DECIMAL(20,5)) AS sales, CAST(sum(order_profit_per_order) AS DECIMAL(20,5)) AS profit
FROM staging WHERE order_item_id IS NOT NULL
GROUP BY ROLLUP (department_name, category_name)
