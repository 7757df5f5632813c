WITH spend AS (
    SELECT customer_key, order_year, coalesce(sum(revenue), 0) AS now,
           min(order_year) OVER (PARTITION BY customer_key) AS first_year
    FROM lines WHERE customer_key IS NOT NULL AND order_year IS NOT NULL GROUP BY customer_key, order_year
)
SELECT order_year,
       coalesce(sum(past), 0)::DOUBLE AS revenue_last_year,
       sum(if(order_year = first_year, now, 0))::DOUBLE AS new_usd,
       sum(if(order_year > first_year AND past IS NULL, now, 0))::DOUBLE AS won_back_usd,
       sum(if(now > past, now - past, 0))::DOUBLE AS growth_usd,
       sum(if(now < past, past - now, 0))::DOUBLE AS decline_usd,
       sum(if(now IS NULL, past, 0))::DOUBLE AS lost_usd,
       sum(now)::DOUBLE AS revenue_usd
FROM spend
FULL JOIN (SELECT customer_key, order_year + 1 AS order_year, now AS past FROM spend) USING (customer_key, order_year)
GROUP BY order_year
HAVING count(now) > 0
