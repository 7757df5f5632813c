WITH merged_customers AS (
    SELECT * FROM customers ANTI JOIN customer_feed USING (customer_key)
    UNION ALL
    SELECT customer_key, name, gender, day, state_code, zip_code, country
    FROM customer_feed LEFT JOIN days ON text = birthday
    WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY sent_at DESC, message_id DESC) = 1
),
spelled AS (
    SELECT 'sales' AS table_name, order_number, line_item, NULL::BIGINT AS buyer, is_new,
           ['order_date', 'delivery_date', 'customer_key', 'store_key', 'product_key', 'quantity', 'currency_code'] AS names,
           [order_date::TEXT, delivery_date::TEXT, customer_key::TEXT, store_key::TEXT, product_key::TEXT,
            quantity::TEXT, currency_code] AS cells
    FROM (SELECT *, false AS is_new FROM sales UNION ALL SELECT *, true FROM merged_sales)
    UNION ALL
    SELECT 'customers', NULL, NULL, customer_key, is_new,
           ['name', 'gender', 'birthday', 'state_code', 'zip_code', 'country'],
           [name, gender, birthday::TEXT, state_code, zip_code, country]
    FROM (SELECT *, false AS is_new FROM customers UNION ALL SELECT *, true FROM merged_customers)
),
per_column AS (
    SELECT table_name, order_number, line_item, buyer, place, names[place] AS name,
           count(*) FILTER (NOT is_new) AS old_rows,
           count(*) FILTER (is_new) AS new_rows,
           list_sort(list(cells) FILTER (NOT is_new)) IS DISTINCT FROM list_sort(list(cells) FILTER (is_new)) AS differs,
           list_sort(list(DISTINCT [cells[place]]) FILTER (NOT is_new))
               IS DISTINCT FROM list_sort(list(DISTINCT [cells[place]]) FILTER (is_new)) AS column_differs
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM spelled)
    GROUP BY ALL
)
SELECT table_name, order_number, line_item, buyer AS customer_key,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows,
       if(old_rows > 0 AND new_rows > 0, coalesce(string_agg(name, ',' ORDER BY place) FILTER (column_differs), ''), NULL)
           AS changed_columns
FROM per_column WHERE differs
GROUP BY table_name, order_number, line_item, buyer, old_rows, new_rows
