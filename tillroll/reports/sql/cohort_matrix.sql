WITH aged AS (
    SELECT customer_key, min(month_start) OVER (PARTITION BY customer_key) AS cohort_month, month_start
    FROM lines WHERE customer_key IS NOT NULL AND month_start IS NOT NULL
),
cells AS (
    SELECT cohort_month, 'm' || date_diff('month', cohort_month, month_start) AS age,
           round((100 * count(DISTINCT customer_key) / max(members))::DECIMAL(38, 11), 2)::DOUBLE AS share
    FROM aged
    JOIN (SELECT cohort_month, count(DISTINCT customer_key) AS members FROM aged GROUP BY ALL) USING (cohort_month)
    GROUP BY ALL
)
PIVOT cells ON age IN ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12') USING max(share)
