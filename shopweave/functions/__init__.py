"""Column expressions for text, time, money, type conversion and JSON."""
