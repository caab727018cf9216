"""Predefined audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blocktally.plans.audits import chain, figures, runs, sources
from blocktally.sources import Folder


def source_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that `block_profits` is readable by running two row counts."""
    return sources.count_check(Folder(spark, data_dir), "block_profits")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the main tables: null, empty and distinct counts and max length."""
    source = Folder(spark, data_dir)
    table_names = ("deliveries", "builders", "aliases", "block_profits")
    return sources.profile_tables(
        {name: source.uninspected(name) for name in table_names}
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages, defined as gaps of more than 30 minutes between deliveries."""
    return sources.delivery_gaps(Folder(spark, data_dir).table("deliveries"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily delivery counts by source of reporting discrepancy."""
    return figures.report_reconciliation(
        *Folder(spark, data_dir).tables("deliveries", "builders")
    )


def late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaderboard entries changed by deliveries that arrived after the report was due."""
    return figures.late_restatement(Folder(spark, data_dir).table("deliveries"))


def report_wait_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leaderboard completeness for a range of publication delays."""
    return figures.wait_tradeoff(Folder(spark, data_dir).table("deliveries"))


def run_replay_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the leaderboard as of each logged run's start time."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "report_runs")
    return runs.replay_leaderboards(*tables)


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries that the logged runs missed, reported once or reported multiple times."""
    return runs.run_coverage(
        *Folder(spark, data_dir).tables("deliveries", "report_runs")
    )


def chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relay's daily chain coverage and its longest coverage gap."""
    return chain.chain_coverage(Folder(spark, data_dir).table("deliveries"))


def contested_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise blocks delivered by multiple keys, showing which organisations displace others."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return chain.contested_blocks(*tables)


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the relay's records against the second node's delivery feed by day."""
    return chain.feed_agreement(
        *Folder(spark, data_dir).tables("deliveries", "delivery_feed")
    )
