SELECT channel, month_start,
       count(*) AS orders,
       avg(units) AS units_per_order,
       avg(total) AS avg_order_usd,
       median(total::DOUBLE) AS median_order_usd
FROM (
    SELECT channel, month_start, order_number, sum(quantity) AS units, sum(revenue) AS total
    FROM lines
    WHERE order_number IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
