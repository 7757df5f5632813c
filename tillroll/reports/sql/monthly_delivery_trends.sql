WITH series AS (
    SELECT month_start, avg(delivery_time) AS mean, row_number() OVER (ORDER BY month_start NULLS FIRST) AS step
    FROM lines WHERE delivered GROUP BY month_start
)
SELECT now.month_start,
       round(now.mean::DECIMAL(38, 11), 2)::DOUBLE AS avg_delivery_days,
       round((now.mean - past.mean)::DECIMAL(38, 11), 2)::DOUBLE AS mom_change_days,
       (SELECT round(avg(mean)::DECIMAL(38, 11), 2)::DOUBLE FROM series WHERE now.step - step IN (0, 1, 2)) AS ma_3mo
FROM series now LEFT JOIN series past ON past.step = now.step - 1
