WITH kept AS (SELECT * FROM lines WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_key,
           ((SELECT max(order_date) FROM kept) - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS orders,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue_usd
    FROM kept GROUP BY customer_key
)
