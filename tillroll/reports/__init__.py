"""Business reports on revenue, products, customers, stores, currencies and delivery."""
