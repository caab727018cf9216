"""Share of delivered blocks per organisation or builder."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.casts import as_int32
from blocktally.functions.shares import format_share, percent
from blocktally.functions.times import REPORT_ENDS, WEEK
from blocktally.operators.counting import (
    count_window_spans,
    sliding_sums,
    sliding_totals,
    with_blocks,
    with_total,
)
from blocktally.operators.ranking import ranking_order, top_k
from blocktally.plans.registry.orgs import (
    sum_blocks_by_org,
    join_counts_to_orgs,
    get_org_memberships,
    resolve_orgs,
    with_primary_org,
)
from blocktally.plans.reports.counts import daily_counts, window_counts
from blocktally.rules import LOOKBACK, ORG_REPORT_SIZE

SHARE_REPORT_COLUMNS = ("org", "blocks", "share")


def build_share_report(
    counts: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    by: Sequence[str] = (),
    k: int = ORG_REPORT_SIZE,
) -> DataFrame:
    """Return the top `k` organisations per window as (*by, place, org, blocks, share).

    A key is counted once per description, and unregistered keys are grouped under a null `org`.
    Shares are relative to all deliveries in the window, so they may not sum to 100.
    """
    org_counts = sum_blocks_by_org(counts, resolve_orgs(builders, aliases), by)
    top_orgs = with_total(
        top_k(org_counts, ranking_order("blocks", "org"), k, by), counts, by
    )
    share = format_share("blocks", "total").alias("share")
    return top_orgs.select(*by, "place", "org", "blocks", share)


def org_share(
    deliveries: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    k: int = ORG_REPORT_SIZE,
) -> DataFrame:
    """Return (org, blocks, share) for the window ending at `as_of` (default now).

    `blocks` is cast to int32, and overflow is an error. `build_share_report` has no such limit.
    """
    counts = window_counts(deliveries, as_of, lookback)
    report = build_share_report(counts, builders, aliases, k=k)
    return report.withColumn("blocks", as_int32("blocks")).select(*SHARE_REPORT_COLUMNS)


def daily_org_share(
    deliveries: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    k: int = ORG_REPORT_SIZE,
) -> DataFrame:
    """Compute `org_share` for every report day with deliveries, keyed by `report_end` and `place`."""
    reports = build_share_report(
        daily_counts(deliveries), builders, aliases, ["report_end"], k
    )
    return reports.withColumn("blocks", as_int32("blocks"))


def compute_rolling_org_share(
    deliveries: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    lookback: timedelta = WEEK,
    k: int = ORG_REPORT_SIZE,
) -> DataFrame:
    """Return daily (report_end, place, org, blocks, share_pct) over a trailing `lookback`."""
    spans = count_window_spans(deliveries, REPORT_ENDS, lookback)
    org_spans = sum_blocks_by_org(
        with_blocks(spans), resolve_orgs(builders, aliases), ["first_tick", "last_tick"]
    )
    org_counts = sliding_sums(org_spans.withColumnRenamed("blocks", "n_rows"), "org")
    top_orgs = top_k(org_counts, ranking_order("n_rows", "org"), k, ["tick"])
    return top_orgs.join(sliding_totals(spans), "tick").select(
        REPORT_ENDS.time_of(F.col("tick")).alias("report_end"),
        "place",
        "org",
        F.col("n_rows").alias("blocks"),
        percent("n_rows", "total").alias("share_pct"),
    )


def compute_balanced_org_share(
    counts: DataFrame, builders: DataFrame, aliases: DataFrame, k: int = ORG_REPORT_SIZE
) -> DataFrame:
    """Return (place, org, blocks, share_tenths) for one window, with shares that sum to 100%.

    Each delivery is counted once; those outside the top `k` form a remainder row with a null `org`.
    Shares are tenths of a percent, rounded to total exactly 1000 by the largest remainder method.
    """
    matched_counts = with_primary_org(counts, builders, aliases).filter(
        "org IS NOT NULL"
    )
    org_counts = matched_counts.groupBy("org").agg(F.sum("blocks").alias("blocks"))
    top_orgs = top_k(org_counts, ranking_order("blocks", "org"), k)
    remainder = (
        counts.select("n_rows")
        .unionByName(top_orgs.select("blocks"), allowMissingColumns=True)
        .agg(
            F.expr("int(count(blocks) + 1) AS place"),
            F.expr("sum(n_rows) - coalesce(sum(blocks), 0) AS blocks"),
        )
    )
    report = top_orgs.unionByName(
        remainder.filter("blocks > 0"), allowMissingColumns=True
    )
    apportioned = _apportion_tenths(with_total(report, counts))
    return apportioned.select("place", "org", "blocks", "share_tenths")


def _apportion_tenths(report: DataFrame) -> DataFrame:
    """Add `share_tenths` values that sum to 1000, using the largest remainder method.

    Expects a small, aggregated report whose `blocks` sum to `total`.
    """
    window_spec = Window.partitionBy("total")
    quotient = F.expr("1000 * blocks div total")
    remainder = F.expr("1000 * blocks % total")
    shortfall = 1000 - F.sum(quotient).over(window_spec)
    remainder_rank = F.row_number().over(window_spec.orderBy(remainder.desc(), "place"))
    return report.withColumn(
        "share_tenths",
        (quotient + (remainder_rank <= shortfall).cast("int")).cast("int"),
    )


def builder_shares(counts: DataFrame) -> DataFrame:
    """Return every builder's block count, share, rank and cumulative share for one window.

    Rank and cumulative share depend only on the block count, so they are computed once per
    distinct count, which avoids sorting the builders. N deliveries have fewer than sqrt(2N) + 1
    distinct counts, which bounds the size of the window partition and the broadcast.
    """
    histogram = counts.groupBy("blocks").agg(
        F.count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows")
    )
    rank_lookup = histogram.selectExpr(
        "blocks",
        "sum(n_rows) OVER () AS total",
        "sum(n_keys) OVER (ORDER BY blocks DESC) - n_keys + 1 AS blocks_rank",
        "sum(n_keys * blocks) OVER (ORDER BY blocks DESC) AS cumulative",
    )
    return counts.join(F.broadcast(rank_lookup), "blocks", "left").select(
        "builder_pubkey",
        "blocks",
        "total",
        percent("blocks", "total").alias("share_pct"),
        format_share("blocks", "total").alias("share"),
        "blocks_rank",
        percent("cumulative", "total").alias("cumulative_pct"),
    )


def org_top_builders(
    counts: DataFrame, builders: DataFrame, aliases: DataFrame, k: int = 3
) -> DataFrame:
    """Return each organisation's top `k` keys in one window, with a remainder row for the rest."""
    key_counts = join_counts_to_orgs(
        counts.filter("blocks > 0"), get_org_memberships(builders, aliases)
    )
    key_counts = key_counts.selectExpr(
        "org", "builder_pubkey", "1L AS n_keys", "blocks"
    )
    top_keys = top_k(key_counts, ranking_order("blocks", "builder_pubkey"), k, ["org"])
    remainder = (
        key_counts.select("org", "n_keys", "blocks")
        .union(top_keys.selectExpr("org", "-n_keys", "-blocks"))
        .groupBy("org")
        .agg(F.sum("n_keys").alias("n_keys"), F.sum("blocks").alias("blocks"))
        .filter("n_keys > 0")
        .withColumn("place", F.lit(k + 1))
    )
    return (
        top_keys.unionByName(remainder, allowMissingColumns=True)
        .withColumn("total", F.sum("blocks").over(Window.partitionBy("org")))
        .withColumn("share_pct", percent("blocks", "total"))
        .select("org", "place", "builder_pubkey", "n_keys", "blocks", "share_pct")
    )
