WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_ts, lsn) AS copy FROM line_changes
    ) AS numbered WHERE copy = 1
)
, per_item AS (
    SELECT order_item_id, count(*) AS change_count, max(lsn) AS last_lsn,
           last(op ORDER BY lsn, change_id) AS op, last(after ORDER BY lsn, change_id) AS after
    FROM firsts GROUP BY order_item_id)
SELECT order_item_id, after.order_id AS order_id, after.order_status AS order_status, after.shipping_date AS shipping_date,
       after.delivery_status AS delivery_status, after.late_delivery_risk AS late_delivery_risk,
       after.order_item_quantity AS order_item_quantity, after.sales AS sales, after.order_item_total AS order_item_total,
       last_lsn, change_count
FROM per_item WHERE op <> 'd'
