SELECT counts.table_name, column_name,
       ordinal_position::INT AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       row_count
FROM (
    SELECT 'sales' AS table_name, count(*) AS row_count FROM raw_sales
    UNION ALL SELECT 'products', count(*) FROM raw_products
    UNION ALL SELECT 'customers', count(*) FROM raw_customers
    UNION ALL SELECT 'stores', count(*) FROM raw_stores
    UNION ALL SELECT 'exchange_rates', count(*) FROM raw_exchange_rates
) counts
JOIN information_schema.columns described ON described.table_name = 'raw_' || counts.table_name
