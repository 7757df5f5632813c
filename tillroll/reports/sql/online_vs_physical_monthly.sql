WITH series AS (SELECT channel, month_start, sum(revenue) AS total FROM lines GROUP BY ALL)
SELECT now.channel, now.month_start, now.total::DOUBLE AS revenue_usd, sum(past.total)::DOUBLE AS running_total_usd
FROM series now
JOIN series past ON past.channel = now.channel AND (past.month_start IS NULL OR past.month_start <= now.month_start)
GROUP BY ALL
