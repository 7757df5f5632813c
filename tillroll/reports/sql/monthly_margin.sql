SELECT month_start,
       earned::DOUBLE AS revenue_usd,
       spent::DOUBLE AS cost_usd,
       (earned - spent)::DOUBLE AS profit_usd,
       round((100 * (earned - spent) / nullif(earned, 0))::DECIMAL(38, 9), 2)::DOUBLE AS margin_pct
FROM (SELECT month_start, sum(revenue) AS earned, sum(quantity * unit_cost_usd) AS spent FROM lines GROUP BY ALL)
