WITH per_product AS (SELECT product_key, sum(sales) AS sales FROM fct_sales_items GROUP BY product_key),
     names AS (SELECT product_key, max(product_name) AS product_name, max(department_name) AS department_name
               FROM dim_product GROUP BY product_key),
     joined AS (
        SELECT n.department_name, p.product_key, n.product_name, p.sales
        FROM per_product AS p
        LEFT JOIN names AS n ON p.product_key = n.product_key),
     ranked AS (
        SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY sales DESC NULLS LAST, product_key ASC NULLS LAST) AS r
        FROM joined)
SELECT department_name, CAST(r AS INTEGER) AS rank, product_key, product_name, CAST(sales AS DECIMAL(20,5)) AS sales
FROM ranked WHERE r <= 10
