-- The added row of nulls changes no figure, and keeps the columns of an empty table in the result.
SELECT column_name,
       count(value) AS n,
       avg(value) AS mean,
       stddev_samp(value) AS std,
       min(value) AS min,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM (
    SELECT COLUMNS(* EXCLUDE (order_date, delivery_date, currency_code))::DOUBLE FROM raw_sales
    UNION ALL BY NAME SELECT NULL AS quantity
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
