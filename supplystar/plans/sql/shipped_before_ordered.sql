SELECT order_id, order_date, shipping_date,
       CAST(floor((epoch_us(order_date) - epoch_us(shipping_date)) / 60000000.0) AS BIGINT) AS gap_minutes
FROM (SELECT DISTINCT s.order_id, o.order_date, s.shipping_date
      FROM core_shipping AS s JOIN core_orders AS o ON s.order_id = o.order_id
      WHERE s.shipping_date IS NOT NULL AND o.order_date IS NOT NULL AND s.shipping_date < o.order_date) AS early
