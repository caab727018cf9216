"""Batch jobs that write output. Each is safe to interrupt at any point and rerun."""
