SELECT p.product_card_id AS product_key, p.product_name, p.product_description, p.product_price,
       p.product_status, p.product_image, c.category_name, d.department_name
FROM core_products AS p
LEFT JOIN core_categories AS c ON p.category_id = c.category_id
LEFT JOIN core_departments AS d ON c.department_id = d.department_id
