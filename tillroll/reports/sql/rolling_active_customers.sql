WITH purchases AS (
    SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS bought
    FROM sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
standing AS (
    SELECT customer_key, (bought + to_months(since::INT))::DATE AS month_start,
           min(since) <= 11 AS is_active, max(since) >= 1 AS was_active
    FROM (SELECT *, unnest(range(13)) AS since FROM purchases)
    GROUP BY ALL
)
SELECT month_start,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (month_start = first_month) AS joined,
       count(*) FILTER (is_active AND NOT was_active AND month_start > first_month) AS returned,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM (SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 MONTH))::DATE AS month_start FROM purchases)
LEFT JOIN standing USING (month_start)
LEFT JOIN (SELECT customer_key, min(bought) AS first_month FROM purchases GROUP BY ALL) USING (customer_key)
GROUP BY month_start
