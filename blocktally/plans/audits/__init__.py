"""Data quality checks for source data and published reports."""
