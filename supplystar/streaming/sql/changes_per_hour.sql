WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, lsn) AS copy FROM line_changes
    ) AS numbered WHERE copy = 1
)
SELECT date_trunc('hour', commit_ts) AS window_start, op, count(*) AS changes, count(DISTINCT order_item_id) AS items
FROM firsts GROUP BY 1, 2
