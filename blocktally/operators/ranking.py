"""Select the top rows per group without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, *tiebreakers: str) -> list[Column]:
    """Return sort keys: `metric` descending, then `tiebreakers` in code point order, nulls last."""
    return [F.desc(metric), *map(F.asc_nulls_last, tiebreakers)]


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, with a one-based rank in `place`.

    Each task limits its rows to `k` per group before the shuffle, so group size does not matter.
    For grouped input, Spark applies this only for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.withColumn("place", row_number).filter(F.col("place") <= k)
    # With a single partition, monotonically_increasing_id() is consecutive and starts at 0.
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "place", F.expr("int(monotonically_increasing_id() + 1)")
    )


def get_latest_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values in each group; nulls sort lowest.

    Partial aggregation means each task shuffles only one candidate per group.
    """
    value_columns = [name for name in df.columns if name not in by]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*by).agg(latest_record.alias("winner")).select(*by, "winner.*")
