"""Reconcile reported metrics against actual deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.shares import percent
from blocktally.functions.times import HOUR, shift_timestamp
from blocktally.operators.counting import (
    count_by_builder,
    count_distinct_ids,
    with_report_end,
)
from blocktally.operators.fence import fence
from blocktally.plans.registry.orgs import registered
from blocktally.plans.trends.boards import compare_leaderboards
from blocktally.rules import BLOCK_THRESHOLD


def report_reconciliation(
    deliveries: DataFrame, builders: DataFrame, threshold: int = BLOCK_THRESHOLD
) -> DataFrame:
    """Break down each report day's `total` by source of reporting discrepancy.

    Rows with null, unregistered and registered keys sum to the total. `repeated_rows` counts
    duplicate deliveries, `overcounted_blocks` comes from join fan-out on keys with multiple
    descriptions, and `small_builder_rows` covers keys at or below the leaderboard threshold.
    """
    dated_deliveries = with_report_end(deliveries)
    registry = registered(builders).distinct()
    entry_counts = registry.groupBy("builder_pubkey").agg(
        F.count("*").alias("n_entries")
    )
    metric_exprs = {
        "null_key_rows": "if(builder_pubkey IS NULL, n_rows, 0)",
        "unregistered_rows": "if(n_entries IS NULL, blocks, 0)",
        "registered_rows": "if(n_entries IS NULL, 0, blocks)",
        "overcounted_blocks": "blocks * (coalesce(n_entries, 1) - 1)",
        "small_builder_rows": f"if(blocks <= {threshold}, blocks, 0)",
    }
    daily_metrics = (
        count_by_builder(dated_deliveries, ["report_end"])
        .join(entry_counts, "builder_pubkey", "left")
        .groupBy("report_end")
        .agg(
            F.sum("n_rows").alias("total"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()),
        )
    )
    distinct_counts = count_distinct_ids(
        dated_deliveries, ["report_end"], "delivery_id"
    )
    return daily_metrics.join(distinct_counts, "report_end").selectExpr(
        "report_end", "total", "total - n_distinct AS repeated_rows", *metric_exprs
    )


def late_restatement(deliveries: DataFrame) -> DataFrame:
    """Return leaderboard entries whose count or rank changed because of late-arriving rows.

    `blocks_seen` and `place_seen` use only the rows that had arrived when the report was due.
    """
    counts = (
        with_report_end(deliveries.filter("builder_pubkey IS NOT NULL"))
        .groupBy("report_end", "builder_pubkey")
        .agg(
            F.expr("count_if(arrived_at <= report_end) AS prev_blocks"),
            F.expr("count(*) AS blocks"),
        )
    )
    return (
        compare_leaderboards(counts)
        .filter("prev_blocks != blocks OR prev_place IS DISTINCT FROM place")
        .withColumnsRenamed({"prev_blocks": "blocks_seen", "prev_place": "place_seen"})
        .select(
            "report_end",
            "builder_pubkey",
            "blocks_seen",
            "blocks",
            "place_seen",
            "place",
        )
    )


def wait_tradeoff(
    deliveries: DataFrame, wait_hours: Sequence[int] = (0, 1, 6, 24, 48, 96)
) -> DataFrame:
    """Measure daily leaderboard errors for each candidate publication delay after 08:00.

    `missing_rows` counts rows that had not arrived by the cutoff. `days_miscounted` counts days
    with an undercounted leaderboard entry, and `days_misranked` counts days with an incorrect
    rank. All delays are evaluated in a single scan.
    """
    arrival_counts = {
        hours: F.count_if(
            F.col("arrived_at") <= shift_timestamp("report_end", hours * HOUR)
        )
        for hours in wait_hours
    }
    counts_by_wait = F.map_from_arrays(
        F.lit(list(arrival_counts)), F.array(*arrival_counts.values())
    )
    counts = (
        with_report_end(deliveries)
        .groupBy("report_end", "builder_pubkey")
        .agg(F.count("*").alias("blocks"), counts_by_wait.alias("by_wait"))
        .transform(fence)
        .selectExpr(
            "* EXCEPT (by_wait)", "explode(by_wait) AS (wait_hours, prev_blocks)"
        )
    )
    missing_counts = counts.groupBy("wait_hours").agg(
        F.expr("sum(blocks - prev_blocks) AS missing_rows"),
        F.sum("blocks").alias("total"),
    )
    error_day_counts = (
        compare_leaderboards(
            counts.filter("builder_pubkey IS NOT NULL"), ["wait_hours", "report_end"]
        )
        .groupBy("wait_hours", "report_end")
        .agg(
            F.expr("bool_or(prev_blocks != blocks) AS miscounted"),
            F.expr("bool_or(prev_place IS DISTINCT FROM place) AS misranked"),
        )
        .groupBy("wait_hours")
        .agg(
            *(
                F.count_if(name).alias(f"days_{name}")
                for name in ("miscounted", "misranked")
            )
        )
    )
    return (
        missing_counts.withColumn("missing_pct", percent("missing_rows", "total"))
        .drop("total")
        .join(error_day_counts, "wait_hours", "left")
        .fillna(0)
    )
