SELECT 'delivered' AS column_name, delivered::VARCHAR AS value, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, delivered))::INT AS position
FROM sales GROUP BY delivered
UNION ALL
SELECT 'currency_code', currency_code, count(*), (row_number() OVER (ORDER BY count(*) DESC, currency_code))::INT
FROM sales WHERE currency_code IS NOT NULL GROUP BY currency_code
UNION ALL
SELECT 'quantity', quantity::VARCHAR, count(*), (row_number() OVER (ORDER BY quantity))::INT
FROM sales WHERE quantity IS NOT NULL GROUP BY quantity
