WITH series AS (
    SELECT category, month_start, sum(revenue) AS total,
           row_number() OVER (PARTITION BY category ORDER BY month_start NULLS FIRST) AS step
    FROM lines GROUP BY category, month_start
)
SELECT now.category, now.month_start,
       now.total::DOUBLE AS revenue_usd,
       past.total::DOUBLE AS revenue_last_year,
       round((100 * (now.total - past.total) / nullif(past.total, 0))::DECIMAL(38, 9), 2)::DOUBLE AS yoy_growth_pct
FROM series now
LEFT JOIN series past ON past.category IS NOT DISTINCT FROM now.category AND past.step = now.step - 12
