"""Predefined trend queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans.reports.counts import daily_counts
from blocktally.plans.trends import boards, builders, market, peaks, software
from blocktally.sources import Folder


def leaderboard_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's leaderboard entries, exits and rank changes."""
    return boards.leaderboard_movers(
        daily_counts(Folder(spark, data_dir).table("deliveries"))
    )


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each builder's runs of consecutive days on the leaderboard."""
    return boards.find_leaderboard_streaks(
        daily_counts(Folder(spark, data_dir).table("deliveries"))
    )


def builder_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each builder's peak 24-hour window and when it first exceeded the block threshold."""
    return peaks.find_peak_windows(Folder(spark, data_dir).table("deliveries"))


def builder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for builder keys."""
    return builders.compute_weekly_retention(
        Folder(spark, data_dir).table("deliveries")
    )


def consecutive_block_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive blocks from the same builder."""
    return builders.find_consecutive_block_runs(
        Folder(spark, data_dir).table("deliveries")
    )


def builder_share_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an established builder's share is above 3x or below 1/3 of its baseline."""
    return builders.detect_share_anomalies(
        daily_counts(Folder(spark, data_dir).table("deliveries"))
    )


def org_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market concentration: top shares, HHI and organisations needed for a majority."""
    deliveries, *registry = Folder(spark, data_dir).tables(
        "deliveries", "builders", "aliases"
    )
    return market.compute_org_concentration(daily_counts(deliveries), *registry)


def weekly_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocks, keys and active days by week and organisation, with all subtotals."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return market.build_weekly_org_rollup(*tables)


def software_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily shares by builder software and version to track rollouts."""
    return software.compute_software_share(Folder(spark, data_dir).table("deliveries"))
