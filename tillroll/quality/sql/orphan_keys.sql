SELECT column_name, missing_key, count(*) AS sales_rows, count(DISTINCT order_number) AS orders
FROM (
    SELECT 'customer_key' AS column_name, customer_key AS missing_key, order_number
    FROM raw_sales ANTI JOIN raw_customers USING (customer_key)
    UNION ALL SELECT 'store_key', store_key, order_number FROM raw_sales ANTI JOIN raw_stores USING (store_key)
    UNION ALL SELECT 'product_key', product_key, order_number FROM raw_sales ANTI JOIN raw_products USING (product_key)
)
GROUP BY ALL
