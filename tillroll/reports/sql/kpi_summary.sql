SELECT round((100 * avg(repeats))::DECIMAL(38, 11), 2)::DOUBLE AS repeat_pct,
       (SELECT round(avg(delivery_time)::DECIMAL(38, 11), 2)::DOUBLE FROM lines) AS avg_delivery_days
FROM (SELECT (count(DISTINCT order_number) > 1)::INT AS repeats FROM lines GROUP BY customer_key)
