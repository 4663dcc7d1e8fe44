SELECT customer_id AS customer_key, customer_fname, customer_lname, customer_email, customer_segment,
       customer_city, customer_state, customer_country, customer_zipcode, customer_street
FROM core_customers
