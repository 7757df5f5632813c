SELECT p.product_key,
       max(order_date) AS last_sold,
       (DATE '2025-01-01' - last_sold)::INT AS idle_days,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM (SELECT DISTINCT product_key FROM products WHERE product_key IS NOT NULL) p
LEFT JOIN (SELECT * FROM sales WHERE quantity > 0 AND order_date < DATE '2025-01-01') USING (product_key)
GROUP BY p.product_key
HAVING last_sold IS NULL OR idle_days > 180
