SELECT count(*) - count(zip_code) AS missing_count,
       count(*) FILTER (regexp_full_match(zip_code, '[\p{Z}\t-\r\x{85}]*')) AS blank_count
FROM raw_customers
