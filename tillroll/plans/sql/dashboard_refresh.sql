SELECT grouping_level, order_year, category,
       sum(total)::DOUBLE AS revenue_usd,
       count(*) AS buyers,
       round((100 * avg(repeats))::DECIMAL(38, 11), 2)::DOUBLE AS repeat_pct,
       round((sum(waited) / nullif(sum(timed), 0))::DECIMAL(38, 11), 2)::DOUBLE AS avg_delivery_days
FROM (
    SELECT grouping(order_year, category)::INT AS grouping_level, order_year, category,
           sum(revenue) AS total,
           (count(DISTINCT order_number) > 1)::INT AS repeats,
           sum(delivery_time) AS waited,
           count(delivery_time) AS timed
    FROM lines GROUP BY customer_key, CUBE (order_year, category)
)
GROUP BY ALL
UNION ALL
SELECT 3, NULL, NULL, NULL, 0, NULL, NULL WHERE NOT EXISTS (FROM lines)
