SELECT DISTINCT department_id, department_name FROM staging WHERE department_id IS NOT NULL
