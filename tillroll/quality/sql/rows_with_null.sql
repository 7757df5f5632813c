SELECT * FROM customers WHERE state_code IS NULL
