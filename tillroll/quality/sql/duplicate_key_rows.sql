SELECT * FROM customers QUALIFY count(*) OVER (PARTITION BY customer_key) > 1
