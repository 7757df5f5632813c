SELECT customers.country, gender,
       CASE WHEN order_year >= year(birthday) THEN (order_year - year(birthday)) // 10 * 10 END::INT AS age_band,
       count(DISTINCT customer_key) AS buyers,
       sum(revenue)::DOUBLE AS revenue_usd
FROM lines JOIN customers USING (customer_key)
GROUP BY ALL
