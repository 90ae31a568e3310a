"""Column expressions for both log formats and for time arithmetic, using only Spark built-ins."""
