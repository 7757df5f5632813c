WITH traded AS (SELECT DISTINCT store_key, order_date FROM sales WHERE order_date IS NOT NULL)
SELECT now.store_key,
       now.order_date + 1 AS gap_start,
       later.order_date - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days,
       gap_days * trading_days / all_days AS missed_days
FROM traded now
ASOF JOIN traded later ON later.store_key = now.store_key AND now.order_date < later.order_date
JOIN (
    SELECT store_key, count(*) AS trading_days, max(order_date) - min(order_date) + 1 AS all_days
    FROM traded GROUP BY ALL
) totals ON totals.store_key = now.store_key
WHERE missed_days >= 10
