"""Rank builders by the number of blocks delivered.

All leaderboards follow the logic of `build_leaderboard`, which takes counts per window and builder.
They differ only in how deliveries are assigned to windows.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.times import HOUR, HOURS, TimeWindow
from blocktally.operators.counting import (
    count_window_spans,
    sliding_sums,
    sliding_totals,
    with_blocks,
)
from blocktally.operators.ranking import ranking_order, top_k
from blocktally.plans.reports.counts import daily_counts, window_counts
from blocktally.rules import (
    BLOCK_THRESHOLD,
    LEADERBOARD_SIZE,
    LOOKBACK,
    REMAINDER_LABEL,
)

LEADERBOARD_COLUMNS = ("builder_pubkey", "blocks", "description")
LOOKBACK_HOURS = (1, 24, 168, 720)


def filter_above_threshold(
    counts: DataFrame, threshold: int = BLOCK_THRESHOLD
) -> DataFrame:
    """Keep builders whose block count is positive and strictly greater than `threshold`."""
    return counts.filter(F.col("blocks") > max(threshold, 0))


def get_top_keys(
    counts: DataFrame,
    by: Sequence[str] = (),
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top `k` qualifying keys per window as (*by, builder_pubkey, blocks, place)."""
    candidates = filter_above_threshold(counts, threshold).select(
        *by, "builder_pubkey", "blocks"
    )
    return top_k(candidates, ranking_order("blocks", "builder_pubkey"), k, by)


def get_top_builders(
    counts: DataFrame,
    builders: DataFrame,
    by: Sequence[str] = (),
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return ranked (*by, place, builder_pubkey, blocks, description) rows, without the remainder.

    A key is ranked once per registry row, or once if it is unregistered. The top `k` rows can
    therefore only come from the top `k` keys and the first `k` registry rows of each, so both
    sides are pruned to those before the join.
    """
    top_keys = get_top_keys(counts, by, threshold, k).drop("place")
    # There are at most k keys per window, so broadcast them to avoid shuffling the registry.
    broadcast_keys = F.broadcast(top_keys.select("builder_pubkey"))
    registry = builders.select("builder_pubkey", "description")
    registry = registry.join(broadcast_keys, "builder_pubkey", "left_semi")
    descriptions = top_k(
        registry, [F.asc_nulls_last("description")], k, ["builder_pubkey"]
    )
    candidates = top_keys.join(descriptions.drop("place"), "builder_pubkey", "left")
    top_builders = top_k(
        candidates, ranking_order("blocks", "builder_pubkey", "description"), k, by
    )
    return top_builders.select(*by, "place", *LEADERBOARD_COLUMNS)


def compute_remainder(
    top_builders: DataFrame, counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each window's remainder row: total deliveries minus the top builders' blocks.

    The value is null if no builder is ranked, and can be negative if one is registered twice.
    """
    combined_counts = counts.select(*by, "n_rows").unionByName(
        top_builders.select(*by, "blocks"), allowMissingColumns=True
    )
    return combined_counts.groupBy(*by).agg(
        F.expr("int(count(blocks) + 1) AS place"),
        F.lit(REMAINDER_LABEL).alias("builder_pubkey"),
        F.expr("sum(n_rows) - sum(blocks) AS blocks"),
        F.lit(REMAINDER_LABEL).alias("description"),
    )


def build_leaderboard(
    counts: DataFrame,
    builders: DataFrame,
    by: Sequence[str] = (),
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return top builders and the remainder as (*by, place, builder_pubkey, blocks, description)."""
    top_builders = get_top_builders(counts, builders, by, threshold, k)
    return top_builders.unionByName(compute_remainder(top_builders, counts, by))


def fill_empty_windows(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add a zero count for each of `windows`, so that empty windows also get a remainder row."""
    zero_counts = windows.withColumns({"blocks": F.lit(0), "n_rows": F.lit(0)})
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def builder_leaderboard(
    deliveries: DataFrame,
    builders: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return (builder_pubkey, blocks, description) for the window ending at `as_of` (default now)."""
    counts = window_counts(deliveries, as_of, lookback)
    return build_leaderboard(counts, builders, threshold=threshold, k=k).select(
        *LEADERBOARD_COLUMNS
    )


def daily_leaderboard(
    deliveries: DataFrame,
    builders: DataFrame,
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build a leaderboard for every report day with deliveries, keyed by `report_end`."""
    return build_leaderboard(
        daily_counts(deliveries), builders, ["report_end"], threshold, k
    )


def build_lookback_leaderboards(
    deliveries: DataFrame,
    builders: DataFrame,
    as_of: datetime | None = None,
    lookback_hours: Sequence[int] = LOOKBACK_HOURS,
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build one leaderboard per `lookback_hours` value, all ending at `as_of`, in a single scan."""
    longest_window = TimeWindow.ending(as_of, max(lookback_hours) * HOUR)
    count_exprs = {
        hours: F.count_if(
            TimeWindow.ending(longest_window.end, hours * HOUR).holds("inserted_at")
        )
        for hours in lookback_hours
    }
    lookbacks = F.array(*map(F.lit, count_exprs))
    counts = (
        deliveries.filter(longest_window.holds("inserted_at"))
        .groupBy("builder_pubkey")
        .agg(
            F.map_from_arrays(lookbacks, F.array(*count_exprs.values())).alias(
                "by_length"
            )
        )
        .selectExpr("builder_pubkey", "explode(by_length) AS (lookback_hours, n_rows)")
    )
    windows = deliveries.sparkSession.tvf.explode(lookbacks).toDF("lookback_hours")
    counts = fill_empty_windows(with_blocks(counts), windows)
    return build_leaderboard(counts, builders, ["lookback_hours"], threshold, k)


def hourly_leaderboard(
    deliveries: DataFrame,
    builders: DataFrame,
    lookback: timedelta = LOOKBACK,
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build a leaderboard for each non-empty sliding window, keyed by its hourly `window_end`."""
    spans = count_window_spans(deliveries, HOURS, lookback)
    counts = with_blocks(sliding_sums(spans, "builder_pubkey", above=threshold))
    totals = sliding_totals(spans).withColumnRenamed("total", "n_rows")
    top_builders = get_top_builders(counts, builders, ["tick"], threshold, k)
    leaderboards = top_builders.unionByName(
        compute_remainder(top_builders, totals, ["tick"])
    )
    return leaderboards.select(
        HOURS.time_of(F.col("tick")).alias("window_end"), "place", *LEADERBOARD_COLUMNS
    )
