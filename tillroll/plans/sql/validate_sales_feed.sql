SELECT message_id, copies,
       CASE
           WHEN missing_key THEN 'missing_key'
           WHEN bad_order_date THEN 'bad_order_date'
           WHEN bad_delivery_date THEN 'bad_delivery_date'
           ELSE 'accepted'
       END AS status,
       EXISTS (SELECT 1 FROM raw_products p WHERE p.product_key = m.product_key) AS known_product,
       EXISTS (SELECT 1 FROM raw_stores s WHERE s.store_key = m.store_key) AS known_store
FROM sales_messages m
