"""Column expressions for names, dates, statuses and the indicator."""
