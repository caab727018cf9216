"""Format reports as chat messages: a title followed by a text table in a code block."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.times import utc_date
from blocktally.operators.counting import count_by_builder, with_total
from blocktally.operators.ranking import ranking_order, top_k
from blocktally.operators.text_table import render_table
from blocktally.plans.registry.orgs import join_counts_to_orgs, get_org_memberships
from blocktally.plans.reports import leaderboards, shares
from blocktally.rules import LEADERBOARD, LEADERBOARD_SIZE, ORG_SHARE, TITLES
from blocktally.sinks import outbox


def format_messages(
    pages: DataFrame, report_name: str, title: str, n_pages: int = 1
) -> DataFrame:
    """Replace `table_text` with `report` and `message`, numbering pages if there are several."""
    page_suffix = (
        F.format_string(f" (%d of {n_pages})", "page") if n_pages > 1 else F.lit("")
    )
    message = F.concat(
        F.lit(title), page_suffix, F.lit("\n```"), "table_text", F.lit("```")
    )
    return pages.withColumns({"report": F.lit(report_name), "message": message}).drop(
        "table_text"
    )


def leaderboard_messages(
    counts: DataFrame, builders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Render each window's leaderboard as (*by, window_rows, report, message)."""
    report = leaderboards.build_leaderboard(counts, builders, by)
    return _build_report_messages(
        LEADERBOARD,
        render_table(report, leaderboards.LEADERBOARD_COLUMNS, by),
        counts,
        by,
    )


def org_share_messages(
    counts: DataFrame, builders: DataFrame, aliases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Render each window's share report as (*by, window_rows, report, message)."""
    report = shares.build_share_report(counts, builders, aliases, by)
    return _build_report_messages(
        ORG_SHARE, render_table(report, shares.SHARE_REPORT_COLUMNS, by), counts, by
    )


def build_daily_messages(
    counts: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build the leaderboard and share report outbox messages for every report day in `counts`."""
    by = ["report_end"]
    return (
        leaderboard_messages(counts, builders, by)
        .unionByName(org_share_messages(counts, builders, aliases, by))
        .withColumns(
            {"report_date": utc_date("report_end"), "window_end": F.col("report_end")}
        )
        .select(*outbox.OUTBOX_COLUMNS)
    )


def build_org_digests(
    deliveries: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Render each organisation's top `k` keys by all-time block count as (org, table_text)."""
    key_counts = join_counts_to_orgs(
        count_by_builder(deliveries), get_org_memberships(builders, aliases)
    )
    matched_counts = key_counts.filter("org IS NOT NULL")
    top_keys = top_k(
        matched_counts, ranking_order("blocks", "builder_pubkey"), k, ["org"]
    )
    return render_table(top_keys, ["builder_pubkey", "blocks"], ["org"])


def _build_report_messages(
    report_name: str, rendered_tables: DataFrame, counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    tables_with_totals = with_total(rendered_tables, counts, by).withColumnRenamed(
        "total", "window_rows"
    )
    return format_messages(
        tables_with_totals.withColumn("page", F.lit(1)),
        report_name,
        TITLES[report_name],
    )
