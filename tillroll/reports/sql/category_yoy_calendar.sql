WITH dated AS (SELECT * FROM lines WHERE month_start IS NOT NULL),
calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated))::DATE
               AS month_start
    FROM (SELECT DISTINCT category FROM dated)
),
series AS (
    SELECT category, month_start, coalesce(sum(revenue), 0) AS total
    FROM (SELECT category, month_start, revenue FROM dated UNION ALL BY NAME SELECT * FROM calendar)
    GROUP BY ALL
)
SELECT now.category, now.month_start,
       now.total::DOUBLE AS revenue_usd,
       past.total::DOUBLE AS revenue_last_year,
       100 * (now.total - past.total) / nullif(past.total, 0) AS yoy_growth_pct
FROM series now
LEFT JOIN series past
    ON past.category IS NOT DISTINCT FROM now.category AND past.month_start + INTERVAL 1 YEAR = now.month_start
