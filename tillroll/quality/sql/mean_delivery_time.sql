SELECT avg(delivery_date - order_date) AS avg_delivery_days FROM sales
