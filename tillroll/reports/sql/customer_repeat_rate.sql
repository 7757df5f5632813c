SELECT count(*) AS customers_total,
       sum(repeats)::BIGINT AS customers_repeat,
       round((100 * avg(repeats))::DECIMAL(38, 11), 2)::DOUBLE AS repeat_pct
FROM (SELECT (count(DISTINCT order_number) > 1)::INT AS repeats FROM lines GROUP BY customer_key)
