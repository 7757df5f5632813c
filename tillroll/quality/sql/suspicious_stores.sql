SELECT *, 'missing_area' AS finding FROM stores WHERE square_meters IS NULL
UNION ALL SELECT *, 'invalid_area' FROM stores WHERE square_meters <= 0 AND state IS DISTINCT FROM 'Online'
UNION ALL SELECT *, 'missing_open_date' FROM stores WHERE open_date IS NULL
UNION ALL SELECT *, 'future_open_date' FROM stores WHERE open_date > DATE '2025-01-01'
