"""Point-in-time audits of logged report runs.

A run's window ends at its actual start time rather than its scheduled time, and only rows that
had arrived by then are visible to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import shift_timestamp, utc_date
from blocktally.operators.counting import count_by_builder
from blocktally.operators.joins import join_intervals
from blocktally.plans.reports.leaderboards import fill_empty_windows, build_leaderboard
from blocktally.rules import LEADERBOARD, LOOKBACK


def replay_leaderboards(
    deliveries: DataFrame, builders: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconstruct the leaderboard published by each successful run, keyed by `run_id`."""
    runs = (
        _filter_successful_runs(runs)
        .filter(F.col("report") == LEADERBOARD)
        .select("run_id", "started_at")
    )
    visible_rows = _join_run_windows(deliveries, runs).filter(
        "arrived_at <= started_at"
    )
    counts = fill_empty_windows(
        count_by_builder(visible_rows, ["run_id"]), runs.select("run_id")
    )
    return build_leaderboard(counts, builders, ["run_id"])


def run_coverage(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Count deliveries covered by zero, one or multiple runs, per report and UTC date.

    `missed_late` counts missed rows that fell within a run's window but had not yet arrived.

    The runs that cover a delivery are consecutive, so the previous two start times determine
    whether a run is the first or second to cover it. This allows map-side aggregation and avoids
    shuffling the deliveries.
    """
    report_window = Window.partitionBy("report").orderBy("started_at")
    run_starts = _filter_successful_runs(runs).select(
        "report",
        "started_at",
        F.lag("started_at", 1).over(report_window).alias("one_before"),
        F.lag("started_at", 2).over(report_window).alias("two_before"),
    )
    delivery_times = deliveries.filter("inserted_at IS NOT NULL").select(
        "inserted_at",
        utc_date("inserted_at").alias("insert_date"),
        F.greatest("inserted_at", "arrived_at").alias("visible_at"),
    )
    coverage_counts = (
        _join_run_windows(delivery_times, run_starts)
        .groupBy("report", "insert_date")
        .agg(
            F.count_if(
                _is_between_starts("inserted_at", "one_before", "started_at")
            ).alias("in_a_window"),
            F.count_if(
                _is_between_starts("visible_at", "one_before", "started_at")
            ).alias("covered"),
            F.count_if(
                _is_between_starts("visible_at", "two_before", "one_before")
            ).alias("covered_again"),
        )
    )
    report_names = runs.agg(F.collect_set("report")).scalar()
    return (
        delivery_times.groupBy("insert_date")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("reports", report_names)
        .withColumn("report", F.explode("reports"))
        .join(coverage_counts, ["report", "insert_date"], "left")
        .fillna(0)
        .selectExpr(
            "report",
            "insert_date",
            "n_rows",
            "n_rows - covered AS missed",
            "covered - covered_again AS covered_once",
            "covered_again",
            "in_a_window - covered AS missed_late",
        )
    )


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter("outcome = 'success' AND started_at IS NOT NULL")


def _join_run_windows(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    windows = runs.withColumn("window_start", shift_timestamp("started_at", -LOOKBACK))
    return join_intervals(
        deliveries, "inserted_at", windows, "window_start", "started_at"
    )


def _is_between_starts(time_col: str, lower: str, upper: str) -> Column:
    """Check whether `time_col` is in (`lower`, `upper`]. A null `lower` is unbounded."""
    return F.expr(
        f"({lower} IS NULL OR {lower} < {time_col}) AND {time_col} <= {upper}"
    )
