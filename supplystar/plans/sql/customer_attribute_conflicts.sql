SELECT customer_id, 'customer_fname' AS column_name, count(DISTINCT customer_fname) AS distinct_values, CAST(max(customer_fname) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_fname) >= 2
UNION ALL
SELECT customer_id, 'customer_lname' AS column_name, count(DISTINCT customer_lname) AS distinct_values, CAST(max(customer_lname) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_lname) >= 2
UNION ALL
SELECT customer_id, 'customer_email' AS column_name, count(DISTINCT customer_email) AS distinct_values, CAST(max(customer_email) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_email) >= 2
UNION ALL
SELECT customer_id, 'customer_password' AS column_name, count(DISTINCT customer_password) AS distinct_values, CAST(max(customer_password) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_password) >= 2
UNION ALL
SELECT customer_id, 'customer_segment' AS column_name, count(DISTINCT customer_segment) AS distinct_values, CAST(max(customer_segment) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_segment) >= 2
UNION ALL
SELECT customer_id, 'customer_street' AS column_name, count(DISTINCT customer_street) AS distinct_values, CAST(max(customer_street) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_street) >= 2
UNION ALL
SELECT customer_id, 'customer_city' AS column_name, count(DISTINCT customer_city) AS distinct_values, CAST(max(customer_city) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_city) >= 2
UNION ALL
SELECT customer_id, 'customer_state' AS column_name, count(DISTINCT customer_state) AS distinct_values, CAST(max(customer_state) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_state) >= 2
UNION ALL
SELECT customer_id, 'customer_zipcode' AS column_name, count(DISTINCT customer_zipcode) AS distinct_values, CAST(max(customer_zipcode) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_zipcode) >= 2
UNION ALL
SELECT customer_id, 'customer_country' AS column_name, count(DISTINCT customer_country) AS distinct_values, CAST(max(customer_country) AS VARCHAR) AS max_value
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_country) >= 2
