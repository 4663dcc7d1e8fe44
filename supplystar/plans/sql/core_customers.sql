SELECT customer_id, max(customer_fname) AS customer_fname, max(customer_lname) AS customer_lname,
       max(customer_email) AS customer_email, max(customer_password) AS customer_password,
       max(customer_segment) AS customer_segment, max(customer_street) AS customer_street,
       max(customer_city) AS customer_city, max(customer_state) AS customer_state,
       max(customer_zipcode) AS customer_zipcode, max(customer_country) AS customer_country
FROM staging WHERE customer_id IS NOT NULL GROUP BY customer_id
