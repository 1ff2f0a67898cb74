"""Look-through ownership analytics on PySpark: direct and indirect stakes and ownership paths."""
