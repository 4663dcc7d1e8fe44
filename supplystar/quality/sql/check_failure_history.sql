WITH results AS (SELECT DISTINCT * FROM check_history),
     runs AS (SELECT run_id, min(run_time) AS run_time FROM results GROUP BY run_id),
     per_run AS (SELECT suite, table_name, check_name, column_name, run_id, bool_or(NOT success) AS failed
                 FROM results GROUP BY suite, table_name, check_name, column_name, run_id),
     ranked AS (SELECT p.*, r.run_time,
                       row_number() OVER (PARTITION BY p.suite, p.table_name, p.check_name, p.column_name
                                          ORDER BY r.run_time DESC, p.run_id DESC) AS recent
                FROM per_run AS p JOIN runs AS r ON p.run_id = r.run_id)
SELECT suite, table_name, check_name, column_name, count(*) AS runs, count(*) FILTER (WHERE failed) AS failures,
       max(run_time) FILTER (WHERE failed) AS last_failure,
       coalesce(min(recent) FILTER (WHERE NOT failed) - 1, count(*)) AS current_streak
FROM ranked GROUP BY suite, table_name, check_name, column_name
