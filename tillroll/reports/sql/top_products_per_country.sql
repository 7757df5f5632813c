SELECT country, product_name,
       total::DOUBLE AS total_revenue_usd,
       (row_number() OVER best_first)::INT AS product_rank
FROM (SELECT country, product_name, sum(revenue) AS total FROM lines GROUP BY ALL)
WINDOW best_first AS (PARTITION BY country ORDER BY total DESC NULLS LAST, product_name NULLS FIRST)
QUALIFY product_rank <= 3
