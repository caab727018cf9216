"""Find each builder's peak trailing window at microsecond precision.

Partitioning a window by key alone would put all rows of a hot key in one task. To avoid this skew,
each day is split into time buckets (`slice`), with more buckets for hotter keys. The count over the
trailing day at time t is the sum of two parts:

    `ends`     rows in t's bucket up to t, plus rows in the bucket one day earlier from t - 1 day on
    `middle`   rows in the full buckets between those two

Both boundary buckets have the same `phase` (index within the day), so `ends` is computed in a window
partitioned by key and phase. `middle` is constant within a bucket, so it is added after each bucket
has been aggregated to a few rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blocktally.functions.times import TimeGrid, to_micros
from blocktally.operators.joins import MAX_SALTS, find_hot_keys
from blocktally.rules import BLOCK_THRESHOLD, LOOKBACK


def find_peak_windows(
    deliveries: DataFrame,
    lookback: timedelta = LOOKBACK,
    threshold: int = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return (builder_pubkey, blocks, peak_blocks, peak_end, first_qualified) for each builder.

    `peak_end` is the earliest delivery time at which the key's trailing count reached its maximum,
    and `first_qualified` is the earliest at which it exceeded `threshold`.
    """
    phase_window = Window.partitionBy("builder_pubkey", "phase").orderBy("time")
    boundary_count = _count_rows_in_range(phase_window, -to_micros(lookback), 0)

    # Above the threshold only the peak matters, so each bucket keeps at most `threshold + 1` rows.
    capped_count = F.least("ends", F.lit(threshold + 1)).alias("level")
    bucket_aggs = (
        _bucket_delivery_times(deliveries, lookback)
        .withColumn("ends", boundary_count)
        .groupBy("builder_pubkey", "phase", "slice", capped_count)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("time").alias("reached"),
            F.expr("max(struct(ends, -time AS earliness)) AS best"),
        )
    )
    bucket_window = Window.partitionBy("builder_pubkey").orderBy("slice")
    interior_count = _count_rows_in_range(bucket_window, 1 - MAX_SALTS, -1)
    return (
        bucket_aggs.withColumn("middle", interior_count)
        .groupBy("builder_pubkey")
        .agg(
            F.sum("n_rows").alias("blocks"),
            F.expr("max(struct(middle + best.ends AS blocks, best.earliness)) AS peak"),
            F.expr(
                f"min(reached) FILTER (WHERE middle + level > {threshold}) AS qualified"
            ),
        )
        .selectExpr(
            "builder_pubkey",
            "blocks",
            "peak.blocks AS peak_blocks",
            "timestamp_micros(-peak.earliness) AS peak_end",
            "timestamp_micros(qualified) AS first_qualified",
        )
    )


def _bucket_delivery_times(deliveries: DataFrame, lookback: timedelta) -> DataFrame:
    """Return (builder_pubkey, time, n_rows, phase, slice) for each key's distinct delivery times.

    `slice` values one `lookback` apart differ by `MAX_SALTS`, even if a key uses fewer buckets.
    """
    valid_deliveries = deliveries.select("builder_pubkey", "inserted_at").dropna()
    lookback_us = to_micros(lookback)
    return (
        valid_deliveries.groupBy("builder_pubkey", "inserted_at")
        .agg(F.count("*").alias("n_rows"))
        .join(
            F.broadcast(find_hot_keys(valid_deliveries, "builder_pubkey")),
            "builder_pubkey",
            "left",
        )
        .withColumn("time", F.unix_micros("inserted_at"))
        .withColumn(
            "phase",
            F.expr(
                f"pmod(time, {lookback_us}) * coalesce(n_salts, 1) div {lookback_us}"
            ),
        )
        .withColumn(
            "slice",
            TimeGrid(lookback).floor("inserted_at") * MAX_SALTS + F.col("phase"),
        )
        .drop("inserted_at", "n_salts")
    )


def _count_rows_in_range(window_spec: WindowSpec, start: int, end: int) -> Column:
    """Sum `n_rows` over an inclusive range of offsets as the difference of two running sums.

    Spark recomputes a sliding frame for every row, whereas running sums take linear time.
    """
    sum_through_end, sum_before_start = (
        F.sum("n_rows").over(
            window_spec.rangeBetween(Window.unboundedPreceding, offset)
        )
        for offset in (end, start - 1)
    )
    return F.coalesce(sum_through_end, F.lit(0)) - F.coalesce(
        sum_before_start, F.lit(0)
    )
