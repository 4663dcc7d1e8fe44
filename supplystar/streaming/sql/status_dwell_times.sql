WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, lsn) AS copy FROM line_changes
    ) AS numbered WHERE copy = 1
)
, ordered AS (
    SELECT order_item_id, lsn, change_id, op, commit_ts, after.order_status AS status,
           row_number() OVER item AS place, lead(commit_ts) OVER item AS next_ts, lead(change_id) OVER item AS next_id
    FROM firsts WINDOW item AS (PARTITION BY order_item_id ORDER BY lsn, change_id)
)
-- Within a run of one status, the place among all changes and the place among those of the status rise together.
, runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY order_item_id, op = 'd', status ORDER BY place) AS run
    FROM ordered
)
, stays AS (
    SELECT status, bool_or(next_id IS NULL) AS open,
           (epoch_us(last(next_ts ORDER BY place)) - epoch_us(first(commit_ts ORDER BY place))) / 3.6e9 AS hours
    FROM runs WHERE op <> 'd' GROUP BY order_item_id, status, run
)
SELECT status AS order_status, count(*) AS stays, count(*) FILTER (WHERE open) AS open_stays,
       avg(hours) FILTER (WHERE NOT open) AS mean_hours, max(hours) FILTER (WHERE NOT open) AS max_hours
FROM stays GROUP BY status
