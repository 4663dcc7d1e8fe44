WITH basket AS (SELECT DISTINCT order_id, product_card_id FROM core_order_items
                WHERE product_card_id IS NOT NULL AND order_id IS NOT NULL),
     pairs AS (SELECT x.product_card_id AS product_a, y.product_card_id AS product_b, count(*) AS orders
               FROM basket AS x JOIN basket AS y ON x.order_id = y.order_id AND x.product_card_id < y.product_card_id
               GROUP BY 1, 2),
     ranked AS (SELECT row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS r, * FROM pairs)
SELECT CAST(r AS INTEGER) AS rank, product_a, product_b, orders FROM ranked WHERE r <= 100
