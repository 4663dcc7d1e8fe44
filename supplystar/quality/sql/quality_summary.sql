SELECT run_id, table_name, min(run_time) AS run_time, count(*) AS checks,
       count(*) FILTER (WHERE error IS NULL AND success) AS passed,
       count(*) FILTER (WHERE error IS NULL AND NOT success) AS failed,
       count(*) FILTER (WHERE error IS NOT NULL) AS errored
FROM (SELECT DISTINCT * FROM check_history) AS results
GROUP BY run_id, table_name
