SELECT 'customers' AS table_name, 'gender' AS column_name, gender AS value FROM raw_customers
UNION (SELECT DISTINCT 'customers', 'zip_code', zip_code FROM raw_customers ORDER BY zip_code NULLS FIRST LIMIT 20)
UNION SELECT 'stores', 'country', country FROM raw_stores
UNION SELECT 'stores', 'state', state FROM raw_stores
