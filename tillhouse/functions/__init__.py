"""Column expressions for money, dates and CSV parsing, using only built-in Spark functions."""
