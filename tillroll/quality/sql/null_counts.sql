WITH counts AS (
    SELECT 'sales' AS table_name, count(*) - count(COLUMNS(* EXCLUDE delivered)) AS "\0" FROM sales
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM products
    UNION ALL BY NAME SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM customers
    UNION ALL BY NAME SELECT 'stores' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM stores
    UNION ALL BY NAME SELECT 'exchange_rates' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM exchange_rates
)
SELECT * FROM counts UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
