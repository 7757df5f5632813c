SELECT order_year, channels,
       count(*) AS buyers,
       sum(total)::DOUBLE AS revenue_usd,
       round(avg(total)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_per_buyer_usd
FROM (
    SELECT order_year, if(count(DISTINCT channel) = 2, 'Both', min(channel)) AS channels,
           coalesce(sum(revenue), 0) AS total
    FROM lines WHERE customer_key IS NOT NULL AND order_year IS NOT NULL GROUP BY customer_key, order_year
)
GROUP BY ALL
