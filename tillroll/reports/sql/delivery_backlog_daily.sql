SELECT store_key,
       order_date + waited::INT AS backlog_date,
       count(*) AS waiting_lines,
       count(DISTINCT order_number) AS waiting_orders,
       max(waited)::INT AS oldest_days
FROM (SELECT *, unnest(range(delivery_time)) AS waited FROM sales WHERE delivery_time > 0)
GROUP BY ALL
