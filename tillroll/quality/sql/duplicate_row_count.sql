SELECT 'sales' AS table_name, count(*) - count(DISTINCT whole_row) AS duplicates FROM sales whole_row
UNION ALL SELECT 'products', count(*) - count(DISTINCT whole_row) FROM products whole_row
UNION ALL SELECT 'customers', count(*) - count(DISTINCT whole_row) FROM customers whole_row
UNION ALL SELECT 'stores', count(*) - count(DISTINCT whole_row) FROM stores whole_row
UNION ALL SELECT 'exchange_rates', count(*) - count(DISTINCT whole_row) FROM exchange_rates whole_row
