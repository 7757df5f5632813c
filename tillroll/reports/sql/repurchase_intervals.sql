SELECT customer_key,
       count(*) AS purchase_days,
       min(order_date) AS first_day,
       max(order_date) AS last_day,
       arg_min(gap, order_date) AS days_to_second,
       median(gap) AS median_gap,
       max(gap) AS longest_gap
FROM (
    SELECT *, (lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) - order_date)::INT AS gap
    FROM (SELECT DISTINCT customer_key, order_date FROM sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
)
GROUP BY customer_key
