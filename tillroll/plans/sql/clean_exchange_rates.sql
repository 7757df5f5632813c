SELECT * FROM exchange_rates
