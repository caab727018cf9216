"""Market-wide metrics. Each key is assigned to one organisation to avoid double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import MIDNIGHTS, MONDAYS
from blocktally.plans.registry.orgs import with_primary_org


def compute_org_concentration(
    daily_counts: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute the concentration of blocks among organisations for each report day.

    `top1` and `top3` are the fractions held by the largest one and three organisations, `hhi` is
    the Herfindahl-Hirschman index, and `orgs_for_majority` is the minimum number of organisations
    holding more than half of the blocks. Each unregistered key counts as its own organisation.

    Organisations with equal block counts are interchangeable in all four metrics, so only each
    day's distinct counts are sorted. N blocks yield fewer than sqrt(2N) distinct counts.
    """
    size_histogram = (
        daily_counts.filter("builder_pubkey IS NOT NULL")
        .transform(with_primary_org, builders, aliases)
        .groupBy("report_end", "org", F.expr("if(org IS NULL, builder_pubkey, NULL)"))
        .agg(F.sum("blocks").alias("size"))
        .groupBy("report_end", "size")
        .agg(F.count("*").alias("n_orgs"))
    )
    size_desc_window = "OVER (PARTITION BY report_end ORDER BY size DESC)"
    ranked = size_histogram.selectExpr(
        "*",
        "sum(n_orgs * size) OVER (PARTITION BY report_end) AS blocks",
        f"sum(n_orgs) {size_desc_window} - n_orgs AS orgs_above",
        f"sum(n_orgs * size) {size_desc_window} - n_orgs * size AS blocks_above",
    )
    blocks_to_majority = "blocks div 2 + 1 - blocks_above"
    orgs_needed = f"({blocks_to_majority} + size - 1) div size"
    return ranked.groupBy("report_end", "blocks").agg(
        F.expr("sum(n_orgs) AS n_orgs"),
        F.expr("max(size) / blocks AS top1"),
        F.expr(
            "sum(size * greatest(0, least(n_orgs, 3 - orgs_above))) / blocks AS top3"
        ),
        F.expr("sum(n_orgs * pow(size, 2)) / pow(blocks, 2) AS hhi"),
        F.expr(f"sum(greatest(0, least(n_orgs, {orgs_needed}))) AS orgs_for_majority"),
    )


def build_weekly_org_rollup(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Count blocks, distinct keys and distinct dates by UTC week and organisation, with subtotals.

    `grain` is 'week_org', 'week', 'org' or 'total'. Distinct counts roll up exactly: each week's
    dates are encoded as a seven-bit mask, and totals across weeks count a key in its first week only.
    """
    weekday = F.pmod(MIDNIGHTS.floor("inserted_at"), F.lit(7)).cast("int")
    weekly_key_counts = (
        deliveries.filter("builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL")
        .withColumns(
            {
                "week_start": MONDAYS.date_of(MONDAYS.floor("inserted_at")),
                "day": weekday,
            }
        )
        .groupBy("builder_pubkey", "week_start")
        .agg(F.count("*").alias("blocks"), F.expr("bit_or(shiftleft(1, day)) AS days"))
        .withColumn(
            "first_week", F.min("week_start").over(Window.partitionBy("builder_pubkey"))
        )
        .transform(with_primary_org, builders, aliases)
    )
    grouping_sets = [["week_start", "org"], ["week_start"]]
    weekly_totals = weekly_key_counts.groupingSets(
        grouping_sets, "week_start", "org"
    ).agg(
        F.expr("grouping(org) = 0 AS by_org"),
        F.expr("sum(blocks) AS blocks"),
        F.expr("count(*) AS active_keys"),
        F.expr("count_if(week_start = first_week) AS new_keys"),
        F.expr("bit_count(bit_or(days)) AS n_days"),
    )
    expand_grains_expr = """stack(
        2,
        if(by_org, 'week_org', 'week'), week_start, active_keys,
        if(by_org, 'org', 'total'), NULL, new_keys
    ) AS (grain, week_start, n_builders)"""
    partial_aggs = weekly_totals.selectExpr(
        expand_grains_expr, "org", "blocks", "n_days"
    )
    total_if_empty = deliveries.sparkSession.sql("SELECT 'total' AS grain")
    measures = ("blocks", "n_builders", "n_days")
    return (
        partial_aggs.unionByName(total_if_empty, allowMissingColumns=True)
        .groupBy("grain", "week_start", "org")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )
