SELECT 'sales' AS table_name, count(*) - count(DISTINCT row(order_number, line_item)) AS duplicates FROM sales
UNION ALL SELECT 'products', count(*) - count(DISTINCT row(product_key)) FROM products
UNION ALL SELECT 'customers', count(*) - count(DISTINCT row(customer_key)) FROM customers
UNION ALL SELECT 'stores', count(*) - count(DISTINCT row(store_key)) FROM stores
UNION ALL SELECT 'exchange_rates', count(*) - count(DISTINCT row(rate_date, currency)) FROM exchange_rates
