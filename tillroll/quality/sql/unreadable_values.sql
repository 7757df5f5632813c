WITH date_texts (table_name, column_name, text) AS (
    SELECT 'sales', 'order_date', order_date FROM raw_sales
    UNION ALL SELECT 'sales', 'delivery_date', delivery_date FROM raw_sales
    UNION ALL SELECT 'customers', 'birthday', birthday FROM raw_customers
    UNION ALL SELECT 'stores', 'open_date', open_date FROM raw_stores
    UNION ALL SELECT 'exchange_rates', 'rate_date', rate_date FROM raw_exchange_rates
),
money_texts (table_name, column_name, text) AS (
    SELECT 'products', 'unit_cost_usd', unit_cost_usd FROM raw_products
    UNION ALL SELECT 'products', 'unit_price_usd', unit_price_usd FROM raw_products
)
SELECT table_name, column_name, text AS raw_text, count(*) AS n, table_name IN ('sales', 'products') AS fails_load
FROM (
    SELECT * FROM date_texts ANTI JOIN days USING (text)
    UNION ALL SELECT * FROM money_texts ANTI JOIN amounts USING (text)
)
WHERE trim(text, ' ') <> ''
GROUP BY ALL
