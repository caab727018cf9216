"""Intermediate results of the two reports, each exposed as a query over a folder of tables.

Use these to trace an incorrect value in a message to the step that produced it. Steps that
depend on the report day return results for every day, keyed by `report_end`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions import casts, labels, shares
from blocktally.functions.times import TimeWindow
from blocktally.operators import counting
from blocktally.operators.joins import fan_out_join
from blocktally.operators.text_table import render_table
from blocktally.plans import EXAMPLE_AS_OF
from blocktally.plans.registry import orgs
from blocktally.plans.reports import leaderboards
from blocktally.plans.reports.counts import daily_counts
from blocktally.plans.reports.custom import run_statement
from blocktally.plans.reports.messages import build_daily_messages
from blocktally.plans.reports.shares import daily_org_share
from blocktally.sources import Folder, alias_table

BY_DAY = ("report_end",)

# Map placeholder descriptions to a single organisation.
PLACEHOLDER_ALIASES = {"": "unnamed", " ": "unnamed", "others": "unnamed"}

BUILDERS_ABOVE_AVERAGE = """
    WITH hours AS (
        SELECT builder_pubkey, floor(unix_micros(inserted_at) / 3600000000) AS hour, count(*) AS n
        FROM deliveries
        WHERE builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL
        GROUP BY ALL
    ), careers (builder_pubkey, active_hours, blocks) AS (
        SELECT builder_pubkey, count(*), sum(n) FROM hours GROUP BY builder_pubkey
    )
    SELECT * FROM careers WHERE blocks > (SELECT avg(blocks) FROM careers)
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the schema-validated deliveries table used by every job."""
    return Folder(spark, data_dir).table("deliveries")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in `block_profits`."""
    return counting.row_count(Folder(spark, data_dir).uninspected("block_profits"))


def row_count_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `row_count` with a one-row limit applied to the result, not the input."""
    return row_count(spark, data_dir).limit(1)


def trailing_window(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Return the deliveries in the report window ending at `as_of`."""
    columns = "delivery_id", "builder_pubkey", "inserted_at"
    return Folder(spark, data_dir).deliveries_in(TimeWindow.ending(as_of), columns)


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocks per builder key over the full history; the null key has zero blocks."""
    return counting.count_by_builder(table_scan(spark, data_dir)).drop("n_rows")


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily counts to a metrics export schema with a constant name and a 32-bit value."""
    return _load_daily_counts(spark, data_dir).select(
        F.lit("blocks").alias("metric"),
        F.col("report_end").alias("measured_at"),
        F.col("builder_pubkey").alias("builder"),
        casts.as_int32("blocks").alias("value"),
    )


def window_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivery totals, including null keys, as used for remainders and shares."""
    return counting.window_totals(_load_daily_counts(spark, data_dir), BY_DAY)


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's block count with the total over the full history."""
    counts = counting.count_by_builder(table_scan(spark, data_dir))
    return counting.with_total(counts, counts).drop("n_rows")


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find builders with above-average block counts using custom SQL with chained CTEs."""
    return run_statement(
        spark, BUILDERS_ABOVE_AVERAGE, {"deliveries": table_scan(spark, data_dir)}
    )


def count_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys above the leaderboard threshold for each day."""
    return leaderboards.filter_above_threshold(
        _load_daily_counts(spark, data_dir)
    ).drop("n_rows")


def join_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's qualifying keys to their descriptions and number of leaderboard rows."""
    registry = orgs.registered(Folder(spark, data_dir).table("builders"))
    entries = registry.groupBy("builder_pubkey", "description").agg(
        F.count("*").alias("n_places")
    )
    candidates = fan_out_join(
        count_threshold(spark, data_dir), entries, "builder_pubkey"
    )
    return candidates.fillna({"n_places": 1})


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 qualifying keys by block count, before the registry join."""
    return leaderboards.get_top_keys(_load_daily_counts(spark, data_dir), BY_DAY)


def top_k_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the blocks on each day's leaderboard; null if no builder is listed."""
    counts = _load_daily_counts(spark, data_dir)
    builders = Folder(spark, data_dir).table("builders")
    top_builders = leaderboards.get_top_builders(counts, builders, BY_DAY)
    top_totals = top_builders.groupBy(*BY_DAY).agg(
        F.sum("blocks").alias("listed_blocks")
    )
    return counting.window_totals(counts, BY_DAY).join(top_totals, "report_end", "left")


def others_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's leaderboard remainder row: the total minus the listed blocks."""
    counts = _load_daily_counts(spark, data_dir)
    builders = Folder(spark, data_dir).table("builders")
    top_builders = leaderboards.get_top_builders(counts, builders, BY_DAY)
    return leaderboards.compute_remainder(top_builders, counts, BY_DAY)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the all-time top builders with their remainder row, keeping duplicates."""
    deliveries, builders = Folder(spark, data_dir).tables("deliveries", "builders")
    return leaderboards.build_leaderboard(
        counting.count_by_builder(deliveries), builders
    ).drop("place")


def distinct_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated registry used by the share report."""
    return orgs.registered(Folder(spark, data_dir).table("builders")).distinct()


def join_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each registry row to the alias for its description, if any."""
    return orgs.with_alias(*Folder(spark, data_dir).tables("builders", "aliases"))


def abbreviate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate each registered key for use as its label when it has no description."""
    keys = orgs.get_registered_keys(Folder(spark, data_dir).table("builders"))
    return keys.withColumn("abbreviation", labels.abbreviate("builder_pubkey"))


def join_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily counts to every matching organisation; null for unregistered keys."""
    return orgs.join_counts_to_orgs(
        _load_daily_counts(spark, data_dir).drop("n_rows"), _load_orgs(spark, data_dir)
    )


def sum_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily blocks for every organisation, including those outside the reported top 10."""
    return orgs.sum_blocks_by_org(
        _load_daily_counts(spark, data_dir), _load_orgs(spark, data_dir), BY_DAY
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's daily share as an unrounded percentage."""
    counts = _load_daily_counts(spark, data_dir)
    org_blocks = orgs.sum_blocks_by_org(counts, _load_orgs(spark, data_dir), BY_DAY)
    blocks_with_total = counting.with_total(org_blocks, counts, BY_DAY)
    return blocks_with_total.withColumn("share_pct", shares.percent("blocks", "total"))


def format_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each organisation's daily share as it appears in the report."""
    blocks_with_total = share_of_total(spark, data_dir).drop("share_pct")
    return blocks_with_total.withColumn("share", shares.format_share("blocks", "total"))


def inline_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily share report with inline aliases instead of the stored alias table."""
    deliveries, builders = Folder(spark, data_dir).tables("deliveries", "builders")
    return daily_org_share(
        deliveries, builders, alias_table(spark, PLACEHOLDER_ALIASES)
    )


def report_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's leaderboard as a text table."""
    builders = Folder(spark, data_dir).table("builders")
    leaderboard = leaderboards.build_leaderboard(
        _load_daily_counts(spark, data_dir), builders, BY_DAY
    )
    return render_table(leaderboard, leaderboards.LEADERBOARD_COLUMNS, BY_DAY)


def report_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both report messages for every day without publishing them."""
    registry = Folder(spark, data_dir).tables("builders", "aliases")
    return build_daily_messages(_load_daily_counts(spark, data_dir), *registry).drop(
        "window_end", "page"
    )


def _load_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(table_scan(spark, data_dir))


def _load_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return orgs.resolve_orgs(*Folder(spark, data_dir).tables("builders", "aliases"))
