SELECT category, month_num,
       round(mean::DECIMAL(38, 5), 2)::DOUBLE AS avg_revenue_usd,
       (row_number() OVER best_first)::INT AS month_rank_in_category
FROM (
    SELECT category, month(order_date)::INT AS month_num,
           sum(revenue) / count(DISTINCT coalesce(order_year, 0)) FILTER (revenue IS NOT NULL) AS mean
    FROM lines GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY category ORDER BY mean DESC NULLS LAST, month_num NULLS FIRST)
