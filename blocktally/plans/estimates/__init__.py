"""Approximate queries with known error bounds, computed from fixed-size summaries."""
