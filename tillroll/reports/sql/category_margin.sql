SELECT category, order_year,
       sum(revenue)::DOUBLE AS revenue_usd,
       sum(profit)::DOUBLE AS profit_usd,
       round((100 * sum(profit) / nullif(sum(revenue), 0))::DECIMAL(38, 9), 2)::DOUBLE AS margin_pct,
       count(*) FILTER (quantity > 0 AND profit < 0) AS lines_below_cost,
       coalesce(sum(-profit) FILTER (quantity > 0 AND profit < 0), 0)::DOUBLE AS loss_usd
FROM (SELECT *, revenue - quantity * unit_cost_usd AS profit FROM lines)
WHERE profit IS NOT NULL
GROUP BY ALL
