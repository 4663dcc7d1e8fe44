SELECT order_item_id, copies
FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL) AS grouped
WHERE copies > 1
