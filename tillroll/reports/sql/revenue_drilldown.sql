SELECT order_year, category, customer_key,
       grouping(order_year, category, customer_key)::INT AS grouping_level,
       sum(revenue)::DOUBLE AS revenue_usd
FROM lines
GROUP BY ROLLUP (order_year, category, customer_key)
