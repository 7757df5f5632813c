WITH series AS (
    SELECT month_start, sum(revenue) AS total, row_number() OVER (ORDER BY month_start NULLS FIRST) AS step
    FROM lines GROUP BY month_start
)
SELECT now.month_start,
       now.total::DOUBLE AS revenue_usd,
       round((100 * (now.total - past.total) / nullif(past.total, 0))::DECIMAL(38, 9), 2)::DOUBLE AS mom_pct_change,
       (SELECT round(avg(total)::DECIMAL(38, 5), 2)::DOUBLE FROM series WHERE now.step - step IN (0, 1, 2)) AS ma_3mo
FROM series now LEFT JOIN series past ON past.step = now.step - 1
