"""Column expressions for dates, holidays, times, text and JSON, using only built-in Spark functions."""
