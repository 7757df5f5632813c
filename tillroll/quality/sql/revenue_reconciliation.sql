SELECT date_trunc('month', order_date)::DATE AS month_start,
       CASE
           WHEN prices IS NULL THEN 'no_product'
           WHEN places IS NULL THEN 'no_store'
           WHEN len(prices) * places = 1 THEN 'once'
           ELSE 'multiplied'
       END AS outcome,
       count(*) AS sales_rows,
       coalesce(sum(len(prices) * places), 0)::BIGINT AS view_lines,
       sum(list_sum(prices) * quantity * places)::DOUBLE AS revenue_usd
FROM sales
LEFT JOIN (SELECT product_key, list(unit_price_usd) AS prices FROM products GROUP BY ALL) USING (product_key)
LEFT JOIN (SELECT store_key, count(*) AS places FROM stores GROUP BY ALL) USING (store_key)
GROUP BY ALL
