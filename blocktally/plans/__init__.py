"""Batch analyses, implemented as DataFrame transformations and grouped by subject.

Each subject's `queries` module binds them to a directory of tables, exposing
`(spark, data_dir)` functions that the CLI runs by name.
"""

from datetime import UTC, datetime

# Built-in queries default to a fixed timestamp instead of the current time for reproducibility.
EXAMPLE_AS_OF = datetime(2024, 1, 21, 8, tzinfo=UTC)
