SELECT * FROM products WHERE least(unit_cost_usd, unit_price_usd) <= 0
