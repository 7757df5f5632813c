SELECT 'sales' AS table_name, date_trunc('month', order_date)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT customer_key) AS distinct_keys
FROM sales GROUP BY month_start
UNION ALL
SELECT 'exchange_rates', date_trunc('month', rate_date)::DATE AS month_start, count(*), count(DISTINCT currency)
FROM exchange_rates GROUP BY month_start
