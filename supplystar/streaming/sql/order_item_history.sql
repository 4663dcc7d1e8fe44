WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, lsn) AS copy FROM line_changes
    ) AS numbered WHERE copy = 1
)
, ordered AS (
    SELECT *, lead(commit_ts) OVER item AS next_ts, lead(change_id) OVER item AS next_id,
           count(*) FILTER (WHERE op <> 'd') OVER item AS version
    FROM firsts WINDOW item AS (PARTITION BY order_item_id ORDER BY lsn, change_id)
)
SELECT order_item_id, CAST(version AS INTEGER) AS version, commit_ts AS valid_from, next_ts AS valid_to,
       next_id IS NULL AS is_current, after.order_id AS order_id, after.order_status AS order_status,
       after.shipping_date AS shipping_date, after.delivery_status AS delivery_status,
       after.late_delivery_risk AS late_delivery_risk, after.order_item_quantity AS order_item_quantity,
       after.sales AS sales, after.order_item_total AS order_item_total
FROM ordered WHERE op <> 'd'
