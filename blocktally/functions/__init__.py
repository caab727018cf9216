"""Column expressions using only Spark SQL built-ins. String arguments are input column names."""
