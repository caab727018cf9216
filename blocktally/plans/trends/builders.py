"""Builder trends: cohort retention, consecutive block runs and share anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.shares import percent
from blocktally.functions.times import MONDAYS, REPORT_ENDS
from blocktally.operators.counting import sliding_sums, sliding_totals, window_totals
from blocktally.operators.ranking import get_latest_records
from blocktally.operators.sequences import find_consecutive_runs


def compute_weekly_retention(deliveries: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of keys, grouped by UTC week of first delivery."""
    weekly_counts = (
        deliveries.filter("builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL")
        .groupBy("builder_pubkey", MONDAYS.floor("inserted_at").alias("week"))
        .agg(F.count("*").alias("blocks"))
        .withColumn("cohort", F.min("week").over(Window.partitionBy("builder_pubkey")))
    )
    cohorts = weekly_counts.groupBy("cohort", "week").agg(
        F.count("*").alias("active_builders"), F.sum("blocks").alias("blocks")
    )
    # All of a cohort's keys are active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_builders").over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        MONDAYS.date_of(F.col("cohort")).alias("cohort_week"),
        F.expr("int(week - cohort) AS weeks_since"),
        "cohort_size",
        "active_builders",
        "blocks",
        F.expr("active_builders / cohort_size AS retention"),
    )


def resolve_block_builders(deliveries: DataFrame) -> DataFrame:
    """Return (block_number, builder_pubkey), deduplicated to the latest delivery per block."""
    valid_deliveries = deliveries.filter("block_number IS NOT NULL")
    block_deliveries = valid_deliveries.select(
        "block_number", "delivery_id", "builder_pubkey"
    )
    return get_latest_records(block_deliveries, ["block_number"], ["delivery_id"]).drop(
        "delivery_id"
    )


def find_consecutive_block_runs(
    deliveries: DataFrame, min_length: int = 2
) -> DataFrame:
    """Return each builder's block runs as (first_block, last_block, builder_pubkey, run_length)."""
    block_builders = resolve_block_builders(deliveries).filter(
        "builder_pubkey IS NOT NULL"
    )
    return find_consecutive_runs(
        block_builders, "builder_pubkey", "block_number", min_length
    ).selectExpr(
        "first AS first_block",
        "last AS last_block",
        "builder_pubkey",
        "last - first + 1 AS run_length",
    )


def detect_share_anomalies(
    daily_counts: DataFrame,
    baseline_days: int = 7,
    baseline_threshold: int = 70,
    factor: int = 3,
) -> DataFrame:
    """Find days when a builder's share is above `factor` or below 1/`factor` times its baseline.

    The baseline is its share over the preceding `baseline_days`, in which it must have more than
    `baseline_threshold` blocks. A builder that stops delivering also counts as a drop.
    """
    counts = daily_counts.withColumn("tick", REPORT_ENDS.floor("report_end"))
    spans = counts.selectExpr(
        "*", "tick + 1 AS first_tick", f"tick + {baseline_days} AS last_tick"
    )
    baseline = sliding_sums(
        spans.withColumn("n_rows", F.col("blocks")),
        "builder_pubkey",
        above=baseline_threshold,
    ).withColumnRenamed("n_rows", "usual_blocks")
    totals = window_totals(counts, ["tick"]).join(
        sliding_totals(spans).withColumnRenamed("total", "usual_total"), "tick"
    )
    # Cross-multiply to compare the shares, using decimals because the products can overflow 64 bits.
    scaled_share = "CAST(blocks AS decimal(38, 0)) * usual_total"
    scaled_baseline = "CAST(usual_blocks AS decimal(38, 0)) * total"
    kind_expr = f"""CASE WHEN {scaled_share} > {scaled_baseline} * {factor} THEN 'spike'
                    WHEN {scaled_share} * {factor} < {scaled_baseline} THEN 'drop' END"""
    return (
        baseline.join(counts, ["builder_pubkey", "tick"], "left")
        .fillna({"blocks": 0})
        # The totals have one row per calendar day, so they are small enough to broadcast.
        .join(F.broadcast(totals), "tick")
        .select(
            REPORT_ENDS.time_of(F.col("tick")).alias("report_end"),
            "builder_pubkey",
            "blocks",
            percent("blocks", "total").alias("share_pct"),
            percent("usual_blocks", "usual_total").alias("usual_pct"),
            F.expr(kind_expr).alias("kind"),
        )
        .filter("kind IS NOT NULL")
    )
