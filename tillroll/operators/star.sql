-- The cleaned tables, the sales lines and the checked feeds, for the statements in the sql folders.
WITH days AS (
    SELECT text,
           CASE
               WHEN regexp_full_match(text, ' *\d\d?/\d\d?/\d{4} *') THEN try_strptime(trim(text, ' '), '%m/%d/%Y')
               WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d *') THEN try_strptime(trim(text, ' '), '%Y-%m-%d')
           END::DATE AS day
    FROM (
        SELECT unnest([order_date, delivery_date]) AS text FROM raw_sales
        UNION SELECT unnest([order_date, delivery_date]) FROM sales_feed
        UNION SELECT birthday FROM raw_customers
        UNION SELECT birthday FROM customer_feed
        UNION SELECT open_date FROM raw_stores
        UNION SELECT rate_date FROM raw_exchange_rates
    )
    WHERE day >= DATE '0001-01-01'
),
amounts AS (
    SELECT text, TRY_CAST(number AS DECIMAL(12, 2)) AS amount
    FROM (
        SELECT DISTINCT text, trim(replace(replace(text, '$', ''), ',', ''), ' ') AS number
        FROM (SELECT unnest([unit_cost_usd, unit_price_usd]) AS text FROM raw_products)
    )
    WHERE regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)') AND amount IS NOT NULL
),
sales AS (
    SELECT r.* REPLACE (o.day AS order_date, d.day AS delivery_date),
           (d.day - o.day)::INT AS delivery_time,
           d.day IS NOT NULL AS delivered
    FROM raw_sales r
    LEFT JOIN days o ON o.text = r.order_date
    LEFT JOIN days d ON d.text = r.delivery_date
),
products AS (
    SELECT r.* REPLACE (c.amount AS unit_cost_usd, p.amount AS unit_price_usd)
    FROM raw_products r
    LEFT JOIN amounts c ON c.text = r.unit_cost_usd
    LEFT JOIN amounts p ON p.text = r.unit_price_usd
),
customers AS (
    SELECT r.* REPLACE (day AS birthday) FROM raw_customers r LEFT JOIN days ON text = r.birthday
),
stores AS (
    SELECT r.* REPLACE (if(isnan(square_meters), NULL, square_meters) AS square_meters, day AS open_date)
    FROM raw_stores r LEFT JOIN days ON text = r.open_date
),
exchange_rates AS (
    SELECT r.* REPLACE (day AS rate_date) FROM raw_exchange_rates r LEFT JOIN days ON text = r.rate_date
),
lines AS (
    SELECT *,
           date_trunc('month', order_date)::DATE AS month_start,
           year(order_date)::INT AS order_year,
           if(state = 'Online', 'Online', 'Physical') AS channel,
           quantity::DECIMAL(20, 0) * unit_price_usd AS revenue
    FROM sales JOIN products USING (product_key) JOIN stores USING (store_key)
),
sales_messages AS (
    SELECT m.* REPLACE (o.day AS order_date, d.day AS delivery_date),
           (d.day - o.day)::INT AS delivery_time,
           d.day IS NOT NULL AS delivered,
           m.order_number IS NULL OR m.line_item IS NULL AS missing_key,
           coalesce(trim(m.order_date, ' ') <> '' AND o.day IS NULL, false) AS bad_order_date,
           coalesce(trim(m.delivery_date, ' ') <> '' AND d.day IS NULL, false) AS bad_delivery_date,
           NOT (missing_key OR bad_order_date OR bad_delivery_date) AS is_valid
    FROM (SELECT *, count(*) AS copies FROM sales_feed GROUP BY ALL) m
    LEFT JOIN days o ON o.text = m.order_date
    LEFT JOIN days d ON d.text = m.delivery_date
),
latest_messages AS (
    SELECT * FROM sales_messages
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY order_number, line_item ORDER BY sent_at DESC, message_id DESC) = 1
),
merged_sales AS (
    SELECT * FROM sales ANTI JOIN latest_messages USING (order_number, line_item)
    UNION ALL
    SELECT order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key,
           quantity, currency_code, delivery_time, delivered
    FROM latest_messages WHERE NOT cancelled
)
