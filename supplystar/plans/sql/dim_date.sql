SELECT md5(strftime(full_date, '%Y-%m-%d')) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month_number, rpad(strftime(full_date, '%B'), 9, ' ') AS month_name,
       CAST(day(full_date) AS INTEGER) AS day_of_month, CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name
FROM (SELECT DISTINCT CAST(t AS DATE) AS full_date
      FROM (SELECT order_date AS t FROM core_orders UNION SELECT shipping_date AS t FROM core_shipping) AS times
      WHERE t IS NOT NULL) AS days
ORDER BY full_date
