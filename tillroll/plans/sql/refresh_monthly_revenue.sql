SELECT date_trunc('month', order_date)::DATE AS month_start, category,
       count(*) FILTER (NOT is_merged) AS lines_before,
       count(*) FILTER (is_merged) AS lines_after,
       coalesce(sum(quantity * unit_price_usd) FILTER (NOT is_merged), 0)::DOUBLE AS revenue_before_usd,
       coalesce(sum(quantity * unit_price_usd) FILTER (is_merged), 0)::DOUBLE AS revenue_after_usd
FROM (SELECT *, false AS is_merged FROM sales UNION ALL SELECT *, true FROM merged_sales)
JOIN products USING (product_key)
JOIN stores USING (store_key)
GROUP BY ALL
