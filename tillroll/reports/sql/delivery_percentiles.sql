SELECT store_key, order_year,
       len(times) AS delivered_lines,
       times[(50 * len(times) + 99) // 100] AS p50_days,
       times[(90 * len(times) + 99) // 100] AS p90_days,
       times[(99 * len(times) + 99) // 100] AS p99_days,
       times[-1] AS max_days
FROM (
    SELECT store_key, year(order_date)::INT AS order_year, list(delivery_time ORDER BY delivery_time) AS times
    FROM sales WHERE delivery_time >= 0 GROUP BY ALL
)
