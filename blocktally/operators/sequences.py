"""Lead, lag and gaps-and-islands operators for series too large for one window partition.

Each operator first processes small slices of the series, then compares only the boundary rows
across slices.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import MINUTE, TimeGrid


def with_next_time(
    events: DataFrame, key: str, time: str, slice_length: timedelta = 10 * MINUTE
) -> DataFrame:
    """Add `next_time`, the timestamp of the next event for the same key, or null if there is none.

    Timestamps must be unique within each key.
    """
    sliced = events.withColumn("slice", TimeGrid(slice_length).floor(time))
    window = Window.partitionBy(key, "slice").orderBy(time)
    with_lead = sliced.withColumns(
        {
            "next_time": F.lead(time).over(window),
            "slice_opening": F.min(time).over(window),
        }
    )
    # The last events of a key's slices share one partition. All others stay partitioned by slice.
    slice_partition = F.when(F.isnotnull("next_time"), F.col("slice"))
    boundary_window = Window.partitionBy(key, slice_partition).orderBy(time)
    next_time = F.coalesce("next_time", F.lead("slice_opening").over(boundary_window))
    return with_lead.select(*events.columns, next_time.alias("next_time"))


def with_previous_number(
    df: DataFrame, column: str, slice_bits: Sequence[int] = (16, 32, 48)
) -> DataFrame:
    """Add `previous`, the next smaller value in a column of distinct numbers (null for the minimum).

    Only the first row of each slice of 2**bits numbers is passed on to the next, wider slice.
    """
    unresolved = df.withColumn("last", F.col(column))
    resolved_dfs = []
    for slice_id in (*(F.shiftright(column, bits) for bits in slice_bits), F.lit(0)):
        window = Window.partitionBy(slice_id)
        previous = F.lag("last").over(window.orderBy(column))
        lagged = unresolved.withColumns(
            {"previous": previous, "last": F.max("last").over(window)}
        )
        resolved_dfs.append(lagged.filter("previous IS NOT NULL"))
        unresolved = lagged.filter("previous IS NULL")
    return reduce(DataFrame.union, resolved_dfs, unresolved).drop("last")


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    column: str,
    min_length: int,
    slice_bits: Sequence[int] = (14, 32),
) -> DataFrame:
    """Return (key, first, last) for each maximal run of consecutive numbers with the same key.

    Values in `column` must be unique. Runs are merged within progressively wider slices of 2**bits
    numbers. Only the two runs at a slice's boundaries can be extended, which bounds partition size.
    """
    runs = df.selectExpr(
        key, f"{column} AS first", f"{column} AS last", "true AS may_grow"
    )
    for bits in slice_bits:
        mask = 2**bits - 1
        runs = (
            _merge_adjacent_runs(runs, key, F.shiftright("first", bits))
            .withColumn(
                "may_grow", F.expr(f"first & {mask} = 0 OR last & {mask} = {mask}")
            )
            .filter(f"may_grow OR last - first + 1 >= {min_length}")
        )
    return _merge_adjacent_runs(runs, key, F.lit(0)).filter(
        f"last - first + 1 >= {min_length}"
    )


def _merge_adjacent_runs(runs: DataFrame, key: str, slice_id: Column) -> DataFrame:
    """Merge adjacent runs with the same key in each slice; completed runs pass through unchanged."""
    sliced = runs.withColumn(
        "slice", F.when(F.col("may_grow"), slice_id).otherwise(F.col("first"))
    )
    window = Window.partitionBy("slice", "may_grow").orderBy("first")
    extends_previous = (F.lag("last").over(window) + 1 == F.col("first")) & (
        F.lag(key).over(window) == F.col(key)
    )
    return (
        sliced.withColumn(
            "opening", F.when(extends_previous, None).otherwise(F.col("first"))
        )
        .withColumn("first", F.max("opening").over(window))
        .groupBy("slice", "may_grow", "first", key)
        .agg(F.max("last").alias("last"))
        .select(key, "first", "last")
    )
