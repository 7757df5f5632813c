WITH quoted AS (SELECT DISTINCT currency, rate_date FROM exchange_rates WHERE exchange > 0),
gaps AS (
    SELECT quote.currency, quote.rate_date + 1 AS gap_start, min(later.rate_date) - 1 AS gap_end
    FROM quoted quote JOIN quoted later ON later.currency = quote.currency AND later.rate_date > quote.rate_date
    GROUP BY ALL
)
SELECT currency, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days, count(order_date) AS sales_rows
FROM gaps LEFT JOIN sales ON currency_code = currency AND order_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY ALL
