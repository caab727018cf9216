"""Delivery counts per builder and window.

Counts are always aggregated before any join. Spark's map-side partial aggregation reduces a skewed
builder key to one row per task and window before the shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.masks import bitmap_bucket, bitmap_agg
from blocktally.functions.times import REPORT_ENDS, TimeGrid


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row `count`, which is 0 for empty input."""
    return df.agg(F.count("*").alias("count"))


def with_report_end(deliveries: DataFrame, grid: TimeGrid = REPORT_ENDS) -> DataFrame:
    """Add the `report_end` of each delivery's report day, dropping rows with a null timestamp.

    Both day bounds are inclusive, so a delivery exactly on a boundary is emitted for both days.
    """
    day_offsets = F.when(grid.hits("inserted_at"), F.expr("array(0, 1)"))
    return (
        deliveries.filter("inserted_at IS NOT NULL")
        .withColumn("days_later", F.explode(day_offsets.otherwise(F.expr("array(0)"))))
        .withColumn(
            "report_end", grid.time_of(grid.ceil("inserted_at") + F.col("days_later"))
        )
        .drop("days_later")
    )


def with_blocks(counts: DataFrame) -> DataFrame:
    """Add `blocks`, the count attributed to a builder: `n_rows`, or 0 if the key is null."""
    return counts.withColumn("blocks", F.expr("if(builder_pubkey IS NULL, 0L, n_rows)"))


def count_by_builder(deliveries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (*by, builder_pubkey, blocks, n_rows), the base counts for all reports.

    Null keys are kept as a group so that totals do not require a second scan of the deliveries.
    """
    counts = deliveries.groupBy(*by, "builder_pubkey").agg(F.count("*").alias("n_rows"))
    return with_blocks(counts).select(*by, "builder_pubkey", "blocks", "n_rows")


def window_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `n_rows` into a `total` for each window."""
    return counts.groupBy(*by).agg(F.expr("coalesce(sum(n_rows), 0) AS total"))


def with_total(df: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's window `total`, computed from `counts` before any join or limit."""
    totals = window_totals(counts, by)
    if by:
        # Safe to broadcast: one row per window, regardless of the number of deliveries or builders.
        return df.join(F.broadcast(totals), list(by), "left")
    return df.withColumn("total", totals.scalar())


def count_window_spans(
    deliveries: DataFrame, grid: TimeGrid, length: timedelta
) -> DataFrame:
    """Count each builder's deliveries by the span of sliding windows that contain them.

    A window ends at every tick and includes both bounds. Its `length` must be a multiple of the
    grid step. Returns (builder_pubkey, first_tick, last_tick, n_rows), the input to `sliding_sums`.
    """
    if length % grid.step:
        raise ValueError(
            f"A window of {length} is not a whole number of steps of {grid.step}"
        )
    return (
        deliveries.filter("inserted_at IS NOT NULL")
        .groupBy(
            "builder_pubkey",
            grid.ceil("inserted_at").alias("first_tick"),
            (grid.floor("inserted_at") + length // grid.step).alias("last_tick"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def sliding_sums(spans: DataFrame, key: str, above: int = 0) -> DataFrame:
    """Return (key, tick, n_rows) for each tick where the sum of a key's spans exceeds `above`.

    Exploding each span into all its windows would multiply the shuffle size by the window length.
    Instead, each span adds a positive and a negative delta to a running sum, and only intervals
    exceeding `above` are exploded. Even a hot key has at most a few rows per tick.
    """
    deltas = spans.repartition(key).selectExpr(
        key, "stack(2, first_tick, n_rows, last_tick + 1, -n_rows) AS (tick, step)"
    )
    tick_window = Window.partitionBy(key).orderBy("tick")
    cumulative_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = deltas.select(
        key,
        "tick",
        F.lead("tick").over(tick_window).alias("next_tick"),
        F.sum("step").over(cumulative_window).alias("n_rows"),
    )
    return (
        intervals.filter("next_tick > tick")
        .filter(F.col("n_rows") > max(above, 0))
        .selectExpr(key, "explode(sequence(tick, next_tick - 1)) AS tick", "n_rows")
    )


def sliding_totals(spans: DataFrame) -> DataFrame:
    """Return (tick, total) for each tick covered by at least one span."""
    return (
        spans.groupBy("first_tick", "last_tick")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr("explode(sequence(first_tick, last_tick)) AS tick", "n_rows")
        .transform(window_totals, ["tick"])
    )


def count_distinct_ids(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return (*by, n_distinct) with the exact distinct count of an integer column."""
    bitmaps = df.groupBy(*by, bitmap_bucket(column)).agg(
        bitmap_agg(column).alias("mask")
    )
    return bitmaps.groupBy(*by).agg(
        F.expr("coalesce(sum(bit_count(mask)), 0) AS n_distinct")
    )
