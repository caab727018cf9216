"""Casts that behave consistently regardless of session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_int32(col_name: str) -> Column:
    """Cast to a 32-bit integer, raising on overflow where a non-ANSI cast would wrap."""
    overflow_error = f"raise_error(concat('{col_name} exceeds 32 bits: ', {col_name}))"
    return F.expr(
        f"nvl2({col_name}, coalesce(try_cast({col_name} AS int), {overflow_error}), NULL)"
    )
