"""Estimate distinct builders, heavy hitters and arrival lag with Spark's built-in sketches."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import (
    DAY,
    MIDNIGHTS,
    REPORT_ENDS,
    elapsed,
    to_micros,
    utc_date,
)
from blocktally.operators.counting import with_report_end

SUMMARY_SCHEMA = "report_end timestamp, blocks bigint, builders binary"

# A theta sketch retains the 2**14 smallest hashes: 128 KB, with a standard error of 0.8%.
THETA_BITS = 14
# Pre-merge sketches in this many groups so that no single task reads every partition's sketch.
MERGE_GROUPS = 64


def summarise_days(deliveries: DataFrame) -> DataFrame:
    """Aggregate each report day into an exact `blocks` count and a sketch of distinct `builders`.

    A theta sketch depends only on the set of keys, regardless of order or duplicates.
    """
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("builder_pubkey"), THETA_BITS)
    return (
        with_report_end(deliveries.filter("builder_pubkey IS NOT NULL"))
        .groupBy("report_end", _merge_group())
        .agg(F.count("*").alias("blocks"), sketch.alias("builders"))
        .groupBy("report_end")
        .agg(
            F.sum("blocks").alias("blocks"), _union_builder_sketches().alias("builders")
        )
    )


def active_builders(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct builders for each summarised day."""
    day_window = Window.orderBy(REPORT_ENDS.floor("report_end"))
    trailing_week = day_window.rangeBetween(-6, 0)
    cumulative = day_window.rangeBetween(Window.unboundedPreceding, 0)
    return summaries.select(
        "report_end",
        "blocks",
        F.theta_sketch_estimate("builders").alias("builders_day"),
        F.theta_sketch_estimate(_union_builder_sketches().over(trailing_week)).alias(
            "builders_week"
        ),
        F.theta_sketch_estimate(_union_builder_sketches().over(cumulative)).alias(
            "builders_ever"
        ),
    )


def estimate_distinct_builders(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct `builders` for an inclusive report date range."""
    summaries_in_range = summaries.filter(
        utc_date("report_end").between(start_date, end_date)
    )
    return summaries_in_range.agg(
        F.theta_sketch_estimate(_union_builder_sketches()).alias("builders")
    )


def find_heavy_hitters(
    deliveries: DataFrame, min_share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Return (builder_pubkey, est_blocks, total) for keys with at least `min_share` of blocks.

    Keys up to `tolerance` below `min_share` may be included. A frequent-items sketch tracking m
    keys has an error below 3 / m of the total; m is chosen so that this is half the tolerance.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must be positive and less than the share")
    error_bound = tolerance / 2
    max_tracked = ceil(3 / error_bound)
    max_results = ceil(1 / (min_share - tolerance))
    merge_sql = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        deliveries.filter("builder_pubkey IS NOT NULL")
        .groupBy(_merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate(builder_pubkey, {max_tracked}) AS sketch"),
            F.count("*").alias("n_rows"),
        )
        # Group by a constant because a global aggregation of sketches fails on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_estimate({merge_sql}, {max_results}) AS leaders"),
            F.sum("n_rows").alias("total"),
        )
        .selectExpr("inline(leaders) AS (builder_pubkey, est_blocks)", "total")
        .filter(F.col("est_blocks") >= F.col("total") * (min_share - error_bound))
    )


def lag_quantiles(
    deliveries: DataFrame,
    per_mille: tuple[int, ...] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate arrival lag quantiles, returning (insert_date, per_mille, n_rows, lag_micros).

    Each value is an observed lag, with a rank error of at most n_rows / `accuracy`.
    """
    # The sketch stores doubles. Offsetting the lag by the date's midnight keeps it close to the
    # arrival timestamp, which avoids precision loss even if `inserted_at` is off by centuries.
    midnight_micros = F.col("day") * to_micros(DAY)
    shifted_lag = elapsed("inserted_at", "arrived_at") + midnight_micros
    quantiles = F.percentile_approx(
        shifted_lag, [level / 1000 for level in per_mille], accuracy
    )
    return (
        deliveries.filter("inserted_at IS NOT NULL")
        .withColumn("day", MIDNIGHTS.floor("inserted_at"))
        .groupBy("day")
        .agg(
            F.count("*").alias("n_rows"),
            F.map_from_arrays(F.lit(list(per_mille)), quantiles).alias("lags"),
        )
        .selectExpr("day", "n_rows", "explode(lags) AS (per_mille, lag)")
        .select(
            MIDNIGHTS.date_of(F.col("day")).alias("insert_date"),
            "per_mille",
            "n_rows",
            (F.col("lag") - midnight_micros).alias("lag_micros"),
        )
    )


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS


def _union_builder_sketches() -> Column:
    return F.theta_union_agg("builders", THETA_BITS)
