SELECT month_start, country, category,
       if(is_new, 'New Customers', 'Repeat Customers') AS status,
       count(DISTINCT customer_key) AS customers
FROM (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY customer_key) AS is_new
    FROM lines WHERE customer_key IS NOT NULL
)
GROUP BY ALL
