WITH known AS (
    SELECT customer_key, name, sum(revenue) AS total FROM lines JOIN customers USING (customer_key) GROUP BY ALL
)
SELECT customer_key, name,
       total::DOUBLE AS lifetime_revenue_usd,
       round((100 * total / (SELECT nullif(sum(total), 0) FROM known))::DECIMAL(38, 11), 2)::DOUBLE AS pct_of_total
FROM known
ORDER BY total DESC NULLS LAST, customer_key, name NULLS FIRST
LIMIT 10
