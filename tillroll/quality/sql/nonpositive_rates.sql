SELECT * FROM exchange_rates WHERE exchange <= 0
