SELECT product_card_id, max(product_name) AS product_name, max(product_description) AS product_description,
       max(product_price) AS product_price, max(product_status) AS product_status,
       max(product_image) AS product_image, max(category_id) AS category_id
FROM staging WHERE product_card_id IS NOT NULL GROUP BY product_card_id
