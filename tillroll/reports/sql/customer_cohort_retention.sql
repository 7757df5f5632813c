WITH aged AS (
    SELECT customer_key, min(month_start) OVER (PARTITION BY customer_key) AS cohort_month, month_start
    FROM lines WHERE customer_key IS NOT NULL
)
SELECT cohort_month,
       date_diff('month', cohort_month, month_start)::INT AS cohort_age_mo,
       count(DISTINCT customer_key) AS active_customers,
       round((100 * count(DISTINCT customer_key) / max(members))::DECIMAL(38, 11), 2)::DOUBLE AS retention_pct
FROM aged
LEFT JOIN (SELECT cohort_month, count(DISTINCT customer_key) AS members FROM aged GROUP BY ALL) USING (cohort_month)
GROUP BY ALL
