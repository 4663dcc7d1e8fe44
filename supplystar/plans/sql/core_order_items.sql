SELECT order_item_id, order_id, order_item_cardprod_id AS product_card_id, order_item_quantity,
       order_item_product_price, order_item_discount_rate, order_item_discount, order_item_profit_ratio,
       order_item_total, sales, benefit_per_order, order_profit_per_order
FROM staging WHERE order_item_id IS NOT NULL
