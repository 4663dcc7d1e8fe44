WITH p AS (SELECT product_card_id, count(*) AS items FROM core_order_items WHERE product_card_id IS NOT NULL GROUP BY product_card_id)
SELECT product_card_id,
       row_number() OVER (ORDER BY items DESC, product_card_id) AS rank,
       items,
       CAST(items AS DOUBLE) / sum(items) OVER () AS share,
       CAST(sum(items) OVER (ORDER BY items DESC, product_card_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / sum(items) OVER () AS cumulative_share
FROM p
