SELECT * FROM customers WHERE birthday > DATE '2025-01-01'
