-- Works in cents and millionths, because DuckDB would divide decimals as doubles.
SELECT country, currency_code, month_start,
       cents / 100 AS revenue_usd,
       sign(millionths) * ((2 * abs(millionths) + quotes) // (2 * quotes)) / 1000000 AS avg_fx,
       sign(cents * millionths) * ((abs(cents * millionths) + 500000 * quotes) // (1000000 * quotes)) / 100
           AS revenue_local_est
FROM (SELECT country, currency_code, month_start, (100 * sum(revenue))::HUGEINT AS cents FROM lines GROUP BY ALL)
LEFT JOIN (
    SELECT currency AS currency_code, date_trunc('month', rate_date)::DATE AS month_start,
           (1000000 * sum(exchange))::HUGEINT AS millionths, count(exchange) AS quotes
    FROM exchange_rates GROUP BY ALL
) USING (currency_code, month_start)
