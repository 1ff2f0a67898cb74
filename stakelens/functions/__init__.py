"""Column expressions for ratios, business dates and maps, using built-in Spark functions."""
