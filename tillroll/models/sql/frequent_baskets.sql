WITH RECURSIVE items AS (
    SELECT DISTINCT order_number, product_key FROM raw_sales WHERE order_number IS NOT NULL AND product_key IS NOT NULL
),
total AS (SELECT count(DISTINCT order_number) AS baskets FROM items),
held AS (
    SELECT order_number, [product_key] AS product_keys FROM items
    UNION ALL
    SELECT order_number, list_append(product_keys, product_key)
    FROM held JOIN items USING (order_number)
    WHERE len(product_keys) < 4 AND product_key > product_keys[-1]
    QUALIFY count(*) OVER (PARTITION BY product_keys, product_key) >= (SELECT greatest(5, baskets * 0.0005) FROM total)
)
SELECT product_keys, len(product_keys)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT baskets FROM total) AS support
FROM held
WHERE len(product_keys) > 1
GROUP BY product_keys
