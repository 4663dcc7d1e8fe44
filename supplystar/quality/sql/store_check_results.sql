SELECT DISTINCT run_id, run_time, suite, table_name, check_name, column_name, element_count, unexpected_count, success, error FROM check_history
