SELECT DISTINCT category_id, category_name, department_id FROM staging WHERE category_id IS NOT NULL
