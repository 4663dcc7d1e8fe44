WITH daily AS (
    SELECT d.full_date, count(*) AS items, CAST(sum(f.sales) AS DECIMAL(20,5)) AS sales
    FROM fct_sales_items AS f JOIN dim_date AS d ON f.order_date_key = d.date_key
    GROUP BY d.full_date)
SELECT full_date, items, sales,
       CAST(sum(sales) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,5)) AS running_sales,
       CAST(sum(sales) OVER (ORDER BY full_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(25,5)) AS sales_7d
FROM daily
