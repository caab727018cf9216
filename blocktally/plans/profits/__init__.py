"""Analyses that combine deliveries with block profit measurements."""
