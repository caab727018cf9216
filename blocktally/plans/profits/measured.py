"""Revenue by organisation and profit measurement coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.shares import percent
from blocktally.functions.times import utc_date
from blocktally.operators.ranking import get_latest_records
from blocktally.plans.registry.orgs import with_primary_org
from blocktally.plans.trends.builders import resolve_block_builders
from blocktally.workspace import checkpoint


def compute_org_profit_share(
    deliveries: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    block_profits: DataFrame,
) -> DataFrame:
    """Compute measured revenue, payout, profit and revenue share per organisation.

    Each block is counted once, using its latest complete measurement. Blocks from unknown keys
    are grouped under a null organisation.
    """
    complete_measurements = block_profits.dropna(
        subset=["block_number", "revenue", "payout"]
    )
    latest_measurements = get_latest_records(
        complete_measurements, ["block_number"], ["measured_at", "measurement_id"]
    )
    builder_totals = (
        resolve_block_builders(deliveries)
        .join(latest_measurements, "block_number")
        .groupBy("builder_pubkey")
        .agg(
            F.count("*").alias("measured_blocks"),
            F.sum("revenue").alias("revenue"),
            F.sum("payout").alias("payout"),
            F.expr("sum(revenue - payout) AS profit"),
            F.expr("count_if(payout > revenue) AS loss_blocks"),
        )
    )
    org_totals = checkpoint(
        with_primary_org(builder_totals, builders, aliases)
        .groupBy("org")
        .agg(*(F.sum(name).alias(name) for name in builder_totals.columns[1:]))
    )
    total_revenue = org_totals.agg(
        F.sum(F.col("revenue").cast("decimal(28, 0)"))
    ).scalar()
    return org_totals.withColumn("all_revenue", total_revenue).select(
        *org_totals.columns, percent("revenue", "all_revenue").alias("revenue_pct")
    )


def compute_profit_coverage(
    deliveries: DataFrame, block_profits: DataFrame
) -> DataFrame:
    """Count blocks per UTC date that are in both tables, in only one, or measured more than once.

    A block is dated by its first delivery, falling back to its first measurement. The tables are
    unioned and aggregated rather than joined to avoid fan-out on blocks duplicated in both.
    """
    delivered = deliveries.selectExpr("block_number", "inserted_at", "1 AS delivery")
    measured = block_profits.selectExpr(
        "block_number", "measured_at", "1 AS measurement"
    )
    block_stats = (
        delivered.unionByName(measured, allowMissingColumns=True)
        .filter("block_number IS NOT NULL")
        .groupBy("block_number")
        .agg(
            F.expr("coalesce(min(inserted_at), min(measured_at)) AS first_seen"),
            F.count("delivery").alias("n_deliveries"),
            F.count("measurement").alias("n_measurements"),
        )
    )
    return block_stats.groupBy(utc_date("first_seen").alias("block_date")).agg(
        F.expr("count_if(n_deliveries > 0 AND n_measurements > 0) AS measured_blocks"),
        F.expr("count_if(n_measurements = 0) AS unmeasured_blocks"),
        F.expr("count_if(n_deliveries = 0) AS undelivered_blocks"),
        F.expr("count_if(n_measurements > 1) AS remeasured_blocks"),
    )
