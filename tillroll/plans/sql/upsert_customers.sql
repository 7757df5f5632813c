SELECT *, NULL::TIMESTAMP AS updated_at FROM customers ANTI JOIN customer_feed USING (customer_key)
UNION ALL
SELECT customer_key, name, gender, day, state_code, zip_code, country, sent_at
FROM customer_feed LEFT JOIN days ON text = birthday
WHERE customer_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sent_at DESC, message_id DESC) = 1
