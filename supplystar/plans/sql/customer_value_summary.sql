WITH f AS (SELECT * FROM fct_sales_items WHERE customer_key IS NOT NULL),
     m AS (SELECT customer_key, count(DISTINCT order_id) AS orders, count(*) AS items,
                  CAST(sum(order_item_total) AS DECIMAL(20,5)) AS spend
           FROM f GROUP BY customer_key),
     s AS (SELECT t.customer_key, min(o.order_date) AS first_order, max(o.order_date) AS last_order
           FROM (SELECT DISTINCT customer_key, order_id FROM f) AS t
           LEFT JOIN core_orders AS o ON t.order_id = o.order_id
           GROUP BY t.customer_key)
SELECT m.customer_key, m.orders, m.items, m.spend, s.first_order, s.last_order,
       CAST(date_diff('day', CAST(s.last_order AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days
FROM m LEFT JOIN s ON m.customer_key = s.customer_key
