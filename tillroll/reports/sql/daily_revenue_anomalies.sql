WITH daily AS (
    SELECT country, order_date, sum(revenue)::DOUBLE AS total
    FROM lines WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT now.country, now.order_date,
       now.total AS revenue_usd,
       avg(past.total) AS baseline_usd,
       (now.total - avg(past.total)) / stddev_samp(past.total) AS z_score
FROM daily now
JOIN daily past ON past.country IS NOT DISTINCT FROM now.country AND now.order_date - past.order_date BETWEEN 1 AND 28
GROUP BY now.country, now.order_date, now.total
HAVING count(*) >= 7 AND count(DISTINCT past.total) > 1 AND abs(z_score) > 3
