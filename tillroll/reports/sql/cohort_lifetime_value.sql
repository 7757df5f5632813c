WITH aged AS (
    SELECT customer_key, min(month_start) OVER (PARTITION BY customer_key) AS cohort_month, month_start, revenue
    FROM lines WHERE customer_key IS NOT NULL AND month_start IS NOT NULL
)
SELECT cohort_month,
       date_diff('month', cohort_month, month_start)::INT AS cohort_age_mo,
       cohort_size,
       total::DOUBLE AS revenue_usd,
       sum(total) OVER (PARTITION BY cohort_month ORDER BY month_start) / cohort_size AS value_per_buyer_usd
FROM (SELECT cohort_month, month_start, coalesce(sum(revenue), 0) AS total FROM aged GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM aged GROUP BY ALL) USING (cohort_month)
