"""The builder registry: key-to-organisation mapping, change history and data quality checks."""
