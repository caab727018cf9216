"""Data quality reports for maintaining the registry and the alias table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.labels import normalise_key, name_stem, null_if_empty
from blocktally.functions.shares import percent
from blocktally.functions.times import DAY, WEEK, TimeWindow, elapsed, timestamp_literal
from blocktally.operators.counting import count_by_builder, with_total
from blocktally.operators.fence import fence
from blocktally.operators.joins import lookup
from blocktally.plans.registry.orgs import (
    registered,
    get_registered_keys,
    with_alias,
    with_org,
)


def find_registry_conflicts(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find keys with multiple registry rows, and the blocks the share report overcounts for each.

    `kind` is 'repeated' for exact duplicates, 'same_org' for different descriptions of one
    organisation, and 'several_orgs' otherwise.
    """
    description_counts = (
        registered(builders).groupBy("builder_pubkey", "description").count()
    )
    conflicts = (
        with_org(description_counts, aliases)
        .groupBy("builder_pubkey")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_descriptions"),
            F.count_distinct("org").alias("n_orgs"),
        )
        .filter("n_rows > 1")
    )
    block_counts = count_by_builder(deliveries).select("builder_pubkey", "blocks")
    return conflicts.join(block_counts, "builder_pubkey", "left").selectExpr(
        *conflicts.columns,
        """CASE WHEN n_descriptions = 1 THEN 'repeated'
                WHEN n_orgs = 1 THEN 'same_org'
                ELSE 'several_orgs' END AS kind""",
        "coalesce(blocks, 0) AS blocks",
        "coalesce(blocks, 0) * (n_descriptions - 1) AS overcounted_blocks",
    )


def find_unregistered_builders(deliveries: DataFrame, builders: DataFrame) -> DataFrame:
    """Find keys that have deliveries but no registry entry, with hints about their operator.

    `usual_tag` is the key's most frequent non-empty `extra_data`. `likely_key` is a registered key
    that matches after normalising padding, case and the '0x' prefix.
    """
    tag_stats = (
        deliveries.filter("builder_pubkey IS NOT NULL")
        .groupBy("builder_pubkey", null_if_empty("extra_data").alias("tag"))
        .agg(
            F.count("*").alias("blocks"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )
    builder_stats = tag_stats.groupBy("builder_pubkey").agg(
        F.sum("blocks").alias("blocks"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.expr("min_by(tag, struct(tag IS NULL, -blocks, tag)) AS usual_tag"),
    )
    registered_keys = get_registered_keys(builders)
    normalised_key = normalise_key("builder_pubkey").alias("spelling")
    likely_matches = registered_keys.groupBy(normalised_key).agg(
        F.min("builder_pubkey").alias("likely_key")
    )
    return (
        builder_stats.join(registered_keys, "builder_pubkey", "left_anti")
        .select("*", normalised_key)
        .join(likely_matches, "spelling", "left")
        .drop("spelling")
    )


def find_idle_builders(
    deliveries: DataFrame,
    builders: DataFrame,
    as_of: datetime | None = None,
    idle_for: timedelta = WEEK,
) -> DataFrame:
    """Find registered keys inactive for `idle_for` up to `as_of`, with their earlier activity."""
    window = TimeWindow.ending(as_of, idle_for)
    builder_stats = (
        deliveries.filter(F.col("inserted_at") <= timestamp_literal(window.end))
        .groupBy("builder_pubkey")
        .agg(
            F.count("*").alias("blocks_before"), F.max("inserted_at").alias("last_seen")
        )
    )
    return (
        get_registered_keys(builders)
        .join(builder_stats, "builder_pubkey", "left")
        .filter(
            F.isnull("last_seen")
            | (F.col("last_seen") < timestamp_literal(window.start))
        )
        .fillna({"blocks_before": 0})
        .withColumn(
            "idle_days",
            elapsed("last_seen", timestamp_literal(window.end), DAY).cast("int"),
        )
    )


def find_alias_candidates(
    builders: DataFrame, aliases: DataFrame, min_stem_length: int = 3
) -> DataFrame:
    """Suggest missing aliases as (description, stem, suggested_org, n_keys).

    Descriptions with the same first word are treated as one organisation, and the one with the
    most keys supplies the canonical name. Descriptions are compared only with it, not pairwise.
    """
    key_counts = (
        registered(builders)
        .filter(F.length(name_stem("description")) >= min_stem_length)
        .groupBy("description")
        .agg(F.count_distinct("builder_pubkey").alias("n_keys"))
    )
    descriptions = with_alias(key_counts, aliases).withColumn(
        "stem", name_stem("description")
    )
    canonical_names = descriptions.groupBy("stem").agg(
        F.expr(
            "min_by(nvl(alias_org, description), struct(-n_keys, description)) AS suggested_org"
        )
    )
    return (
        lookup(descriptions.filter("alias_org IS NULL"), canonical_names, "stem")
        .filter("description != suggested_org")
        .select("description", "stem", "suggested_org", "n_keys")
    )


def compute_alias_impact(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute the impact of the `find_alias_candidates` suggestions, to prioritise their review.

    For each `suggested_org`, `n_descriptions` would be merged into it and add `blocks_gained`,
    counted over all time using the share report's rules. `gained_pct` is their share of all rows.
    """
    counts = fence(count_by_builder(deliveries))
    entries = lookup(registered(builders).distinct(), counts, "builder_pubkey")
    block_counts = entries.groupBy("description").agg(F.sum("blocks").alias("blocks"))
    gains = (
        find_alias_candidates(builders, aliases)
        .join(block_counts, "description")
        .groupBy("suggested_org")
        .agg(
            F.expr("count(*) AS n_descriptions"),
            F.expr("nvl(sum(blocks), 0) AS blocks_gained"),
        )
    )
    share = percent("blocks_gained", "total").alias("gained_pct")
    return with_total(gains, counts).select(*gains.columns, share)
