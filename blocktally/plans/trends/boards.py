"""Daily leaderboard rank changes. Each key gets one rank, regardless of registry duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import DAY, REPORT_ENDS, shift_timestamp
from blocktally.operators.counting import window_totals
from blocktally.operators.ranking import ranking_order, top_k
from blocktally.plans.reports.leaderboards import get_top_keys
from blocktally.rules import BLOCK_THRESHOLD, LEADERBOARD_SIZE


def compare_leaderboards(
    counts: DataFrame,
    group_cols: Sequence[str] = ("report_end",),
    threshold: int = BLOCK_THRESHOLD,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank (*group_cols, builder_pubkey, prev_blocks, blocks) by previous and current count.

    Returns keys on either leaderboard with `prev_place` and `place`, null where not listed.
    """
    unpivot_expr = "stack(2, true, prev_blocks, false, blocks) AS (is_prev, score)"
    qualified = counts.selectExpr("*", unpivot_expr).filter(
        F.col("score") > max(threshold, 0)
    )
    ranked = top_k(
        qualified, ranking_order("score", "builder_pubkey"), k, [*group_cols, "is_prev"]
    )
    return ranked.groupBy(*counts.columns).agg(
        F.expr("max(place) FILTER (WHERE is_prev) AS prev_place"),
        F.expr("max(place) FILTER (WHERE NOT is_prev) AS place"),
    )


def leaderboard_movers(daily_counts: DataFrame) -> DataFrame:
    """For each day with deliveries, classify rank changes of keys listed that day or the prior."""
    paired_counts = (
        daily_counts.withColumn("next_end", shift_timestamp("report_end", DAY))
        .selectExpr(
            "builder_pubkey",
            "stack(2, report_end, 0L, blocks, next_end, blocks, 0L) AS (report_end, before, now)",
        )
        .groupBy("report_end", "builder_pubkey")
        .agg(F.sum("before").alias("prev_blocks"), F.sum("now").alias("blocks"))
    )
    days_with_rows = window_totals(daily_counts, ["report_end"]).filter("total > 0")
    return (
        compare_leaderboards(paired_counts)
        .join(days_with_rows, "report_end")
        .selectExpr(
            "report_end",
            "builder_pubkey",
            "place",
            "prev_place",
            "blocks",
            "prev_blocks",
            """CASE WHEN prev_place IS NULL THEN 'entered'
                    WHEN place IS NULL THEN 'left'
                    WHEN place < prev_place THEN 'up'
                    WHEN place > prev_place THEN 'down'
                    ELSE 'same' END AS movement""",
        )
    )


def find_leaderboard_streaks(daily_counts: DataFrame) -> DataFrame:
    """Find each key's runs of consecutive days on the leaderboard."""
    # Gaps and islands: the day index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("builder_pubkey").orderBy("report_end")
    )
    return (
        get_top_keys(daily_counts, ["report_end"])
        .withColumn("streak", REPORT_ENDS.floor("report_end") - row_number)
        .groupBy("builder_pubkey", "streak")
        .agg(
            F.min("report_end").alias("first_end"),
            F.max("report_end").alias("last_end"),
            F.count("*").alias("n_days"),
            F.sum("blocks").alias("blocks"),
            F.min("place").alias("best_place"),
        )
        .drop("streak")
    )
