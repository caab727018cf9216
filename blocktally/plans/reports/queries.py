"""Predefined leaderboard and share queries over a folder of tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from blocktally.functions.times import HOUR, TimeWindow
from blocktally.plans import EXAMPLE_AS_OF
from blocktally.plans.reports import counts, leaderboards, messages, shares
from blocktally.rules import LOOKBACK
from blocktally.sources import Folder


def builder_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return one day's top builders by block count, with a remainder row for other deliveries."""
    deliveries, builders = _read_window_and_tables(
        Folder(spark, data_dir), as_of, "builders"
    )
    return leaderboards.builder_leaderboard(deliveries, builders, as_of)


def org_share(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return one day's top ten organisations and their shares of all blocks."""
    tables = _read_window_and_tables(
        Folder(spark, data_dir), as_of, "builders", "aliases"
    )
    return shares.org_share(*tables, as_of)


def daily_counts(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count blocks per builder and report day, the input to the leaderboard and share report."""
    deliveries = Folder(spark, data_dir).deliveries_in(
        TimeWindow.of_days(first_day, last_day)
    )
    return counts.daily_counts(deliveries, first_day, last_day)


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard for every report day."""
    return leaderboards.daily_leaderboard(
        *Folder(spark, data_dir).tables("deliveries", "builders")
    )


def daily_org_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share report for every report day."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return shares.daily_org_share(*tables)


def leaderboard_lookbacks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return leaderboards for the hour, day, week and 30 days ending at `as_of`."""
    max_lookback = max(leaderboards.LOOKBACK_HOURS) * HOUR
    deliveries, builders = _read_window_and_tables(
        Folder(spark, data_dir), as_of, "builders", lookback=max_lookback
    )
    return leaderboards.build_lookback_leaderboards(deliveries, builders, as_of)


def hourly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leaderboard snapshot for every hour boundary."""
    deliveries, builders = Folder(spark, data_dir).tables("deliveries", "builders")
    return leaderboards.hourly_leaderboard(deliveries, builders)


def rolling_week_org_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top organisations over a rolling seven-day window, for every day."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return shares.compute_rolling_org_share(*tables)


def builder_shares(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return every builder's block count, rank and share for one day, with no threshold."""
    (deliveries,) = _read_window_and_tables(Folder(spark, data_dir), as_of)
    return shares.builder_shares(counts.window_counts(deliveries, as_of))


def org_share_balanced(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return a one-day share report that counts each block once and totals exactly 100.0%."""
    deliveries, *registry_tables = _read_window_and_tables(
        Folder(spark, data_dir), as_of, "builders", "aliases"
    )
    return shares.compute_balanced_org_share(
        counts.window_counts(deliveries, as_of), *registry_tables
    )


def org_top_builders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return each organisation's top three keys for one day, with a remainder row for the rest."""
    deliveries, *registry_tables = _read_window_and_tables(
        Folder(spark, data_dir), as_of, "builders", "aliases"
    )
    return shares.org_top_builders(
        counts.window_counts(deliveries, as_of), *registry_tables
    )


def org_digest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a text table of each organisation's top keys by block count, for its operator."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return messages.build_org_digests(*tables)


def _read_window_and_tables(
    source: Folder, as_of: datetime, *table_names: str, lookback: timedelta = LOOKBACK
) -> list[DataFrame]:
    """Read one window's deliveries with date partition pruning, then the named tables in full."""
    return [
        source.deliveries_in(TimeWindow.ending(as_of, lookback)),
        *source.tables(*table_names),
    ]
