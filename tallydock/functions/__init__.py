"""Column expressions for text, numbers and dates, using only Spark's built-in functions."""
