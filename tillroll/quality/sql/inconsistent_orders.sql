SELECT order_number,
       count(*) AS sales_rows,
       count(DISTINCT row(order_date)) AS order_dates,
       count(DISTINCT row(customer_key)) AS customers,
       count(DISTINCT row(store_key)) AS stores,
       count(DISTINCT row(currency_code)) AS currencies,
       count(*) FILTER (delivery_date < order_date) AS early_deliveries
FROM sales
WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING greatest(order_dates, customers, stores, currencies) > 1 OR early_deliveries > 0
