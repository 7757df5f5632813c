WITH edits AS (
    SELECT customer_key, name, gender, day AS birthday, state_code, zip_code, country, sent_at AS valid_from
    FROM customer_feed LEFT JOIN days ON text = birthday
    WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, sent_at ORDER BY message_id DESC) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_key ORDER BY valid_from) AS valid_to FROM edits
UNION ALL
SELECT DISTINCT *, NULL::TIMESTAMP, (SELECT min(valid_from) FROM edits WHERE edits.customer_key = c.customer_key)
FROM customers c
WHERE customer_key IS NOT NULL
