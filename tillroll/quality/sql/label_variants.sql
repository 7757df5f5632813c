WITH labels (table_name, column_name, value) AS (
    SELECT 'sales', 'currency_code', currency_code FROM raw_sales
    UNION ALL SELECT 'products', 'product_name', product_name FROM raw_products
    UNION ALL SELECT 'products', 'category', category FROM raw_products
    UNION ALL SELECT 'customers', 'gender', gender FROM raw_customers
    UNION ALL SELECT 'customers', 'country', country FROM raw_customers
    UNION ALL SELECT 'stores', 'country', country FROM raw_stores
    UNION ALL SELECT 'stores', 'state', state FROM raw_stores
    UNION ALL SELECT 'exchange_rates', 'currency', currency FROM raw_exchange_rates
)
SELECT *, first_value(value) OVER same_label AS usual
FROM (SELECT *, count(*) AS n FROM labels WHERE value IS NOT NULL GROUP BY ALL)
WINDOW same_label AS (
    PARTITION BY table_name, column_name, lower(regexp_replace(value, '[\p{Z}\t-\r\x{85}]', '', 'g'))
    ORDER BY n DESC, value
)
QUALIFY value <> usual
