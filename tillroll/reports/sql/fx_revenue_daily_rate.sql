SELECT country, currency_code, month_start,
       sum(revenue)::DOUBLE AS revenue_usd,
       sum(revenue * rate) AS revenue_local,
       count(*) - count(rate) AS unrated_lines
FROM lines
ASOF LEFT JOIN (
    SELECT currency, rate_date, avg(exchange) AS rate
    FROM exchange_rates WHERE exchange > 0 AND rate_date IS NOT NULL GROUP BY ALL
) ON currency = currency_code AND order_date >= rate_date
GROUP BY ALL
