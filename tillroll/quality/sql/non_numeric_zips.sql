SELECT zip_code, country FROM raw_customers WHERE NOT regexp_full_match(zip_code, '\p{Nd}+')
