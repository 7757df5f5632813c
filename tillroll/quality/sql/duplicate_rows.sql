SELECT * FROM customers EXCEPT ALL SELECT DISTINCT * FROM customers
