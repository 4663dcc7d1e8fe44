WITH active AS (
        SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
        FROM core_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
     counts AS (
        SELECT f.cohort_month,
               CAST((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS months_after,
               count(*) AS active
        FROM active AS a JOIN firsts AS f ON a.customer_id = f.customer_id
        GROUP BY 1, 2)
SELECT c.cohort_month, c.months_after, s.cohort_size, c.active
FROM counts AS c JOIN sizes AS s ON c.cohort_month = s.cohort_month
