SELECT category,
       sum(revenue)::DOUBLE AS revenue_usd,
       round((100 * sum(revenue) / (SELECT nullif(sum(revenue), 0) FROM lines))::DECIMAL(38, 11), 2)::DOUBLE
           AS pct_of_total
FROM lines
GROUP BY category
