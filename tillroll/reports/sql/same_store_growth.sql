WITH store_months AS (
    SELECT store_key, country, month_start, sum(revenue) AS total
    FROM lines WHERE channel = 'Physical' AND revenue IS NOT NULL GROUP BY ALL
)
SELECT now.country, now.month_start,
       count(*) AS stores,
       sum(now.total)::DOUBLE AS revenue_usd,
       sum(past.total)::DOUBLE AS revenue_last_year,
       100 * sum(now.total - past.total) / nullif(sum(past.total), 0) AS growth_pct
FROM store_months now
JOIN store_months past
    ON past.store_key = now.store_key
    AND past.country IS NOT DISTINCT FROM now.country
    AND past.month_start + INTERVAL 1 YEAR = now.month_start
GROUP BY ALL
