WITH m AS (SELECT d.year, d.month_number, count(*) AS orders, avg(f.late_delivery_risk) AS late_rate
           FROM fct_shipping_orders AS f JOIN dim_date AS d ON f.order_date_key = d.date_key
           GROUP BY d.year, d.month_number)
SELECT year, month_number, orders, late_rate,
       avg(late_rate) OVER (ORDER BY year * 12 + month_number RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3m
FROM m
