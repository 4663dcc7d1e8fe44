WITH per_customer AS (
    SELECT customer_id, count(DISTINCT order_id) AS n FROM core_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_segment, count(DISTINCT p.customer_id) AS customers,
       count(DISTINCT p.customer_id) FILTER (WHERE p.n >= 2) AS repeat_customers,
       CAST(count(DISTINCT p.customer_id) FILTER (WHERE p.n >= 2) AS DOUBLE) / count(DISTINCT p.customer_id) AS repeat_rate
FROM per_customer AS p LEFT JOIN core_customers AS c ON p.customer_id = c.customer_id
GROUP BY c.customer_segment
