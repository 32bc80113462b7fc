"""Column expressions: parsing delivered text, calendar truncation and comparisons."""
