"""Column expressions: text parsing, exact money arithmetic and calendar months."""
