WITH kept_sales AS (
    SELECT DISTINCT ON (order_number, line_item) * FROM sales
    WHERE order_number IS NOT NULL AND line_item IS NOT NULL
    ORDER BY list_sum([order_date IS NULL, delivery_date IS NULL, customer_key IS NULL, store_key IS NULL,
                       product_key IS NULL, quantity IS NULL, currency_code IS NULL]::INT[]),
             order_date, delivery_date, customer_key, store_key, product_key, quantity, currency_code
),
kept_customers AS (
    SELECT DISTINCT ON (customer_key) customer_key, name, true AS found FROM customers
    ORDER BY list_sum([name IS NULL, gender IS NULL, birthday IS NULL, state_code IS NULL, zip_code IS NULL,
                       country IS NULL]::INT[]), name
),
kept_stores AS (
    SELECT DISTINCT ON (store_key) store_key, country, square_meters, true AS found FROM stores
    ORDER BY list_sum([country IS NULL, state IS NULL, square_meters IS NULL, open_date IS NULL]::INT[]),
             country, state, square_meters
),
kept_products AS (
    SELECT DISTINCT ON (product_key) product_key, category, unit_price_usd, true AS found FROM products
    ORDER BY list_sum([product_name IS NULL, brand IS NULL, color IS NULL, unit_cost_usd IS NULL,
                       unit_price_usd IS NULL, subcategory_key IS NULL, category_key IS NULL, category IS NULL]::INT[]),
             product_name, brand, color, unit_cost_usd, unit_price_usd, subcategory_key, category_key, category
)
SELECT order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key, quantity, currency_code,
       c.found IS NOT NULL AS known_customer, s.found IS NOT NULL AS known_store, p.found IS NOT NULL AS known_product,
       name, country, square_meters, category, unit_price_usd,
       (quantity::DECIMAL(20, 0) * unit_price_usd)::DOUBLE AS revenue_usd
FROM kept_sales
LEFT JOIN kept_customers c USING (customer_key)
LEFT JOIN kept_stores s USING (store_key)
LEFT JOIN kept_products p USING (product_key)
