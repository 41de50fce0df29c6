"""Column expressions: counts, names, delimited records and JSON text."""
