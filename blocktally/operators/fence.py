"""Optimizer barrier that avoids recomputing an expensive step without persisting its result."""

from pyspark.sql import DataFrame


def fence(rows: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator that blocks predicate and projection pushdown.

    Spark reuses a shuffle exchange across query branches only if their plans up to it are
    identical. A single pushed-down filter, even a not-null check inferred from a join, causes a
    branch to scan and shuffle the input again.
    """
    return rows.selectExpr("inline(array(struct(*)))")
