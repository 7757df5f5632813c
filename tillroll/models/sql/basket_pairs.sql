WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
    FROM (SELECT DISTINCT order_number, product_key FROM raw_sales)
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
)
SELECT a.product_key AS product_a, b.product_key AS product_b,
       count(*) AS orders,
       count(*) / a.baskets AS confidence_ab,
       count(*) / b.baskets AS confidence_ba,
       count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_number) FROM items)) AS lift
FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.baskets, b.baskets
HAVING count(*) >= 3
