"""Map builder keys to organisations.

A key can have several descriptions in the registry, so the mapping is available at three grains:
`resolve_orgs` returns one row per key and description, `get_org_memberships` one per key and
organisation, and `get_primary_orgs` one per key.

The registry grows with the number of keys, so it is broadcast only while its files are small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.labels import label_source, org_label
from blocktally.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    is_broadcastable,
    lookup,
)


def registered(builders: DataFrame) -> DataFrame:
    """Return (builder_pubkey, description) for rows with a non-null key, including duplicates."""
    return builders.select("builder_pubkey", "description").filter(
        "builder_pubkey IS NOT NULL"
    )


def get_registered_keys(builders: DataFrame) -> DataFrame:
    """Return the distinct registered `builder_pubkey` values."""
    return registered(builders).select("builder_pubkey").distinct()


def with_alias(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `alias_org` by exact match on `description`. Aliases are not resolved transitively."""
    alias_mapping = aliases.select("description", "alias_org")
    return lookup(df, alias_mapping, "description")


def with_alias_dedup_on_shuffle(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply `with_alias`, deduplicating first if the join requires a shuffle.

    Salting cannot spread identical rows across partitions. Use only where duplicates don't matter.
    """
    return with_alias(
        entries if is_broadcastable(aliases) else entries.distinct(), aliases
    )


def with_org(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `alias_org` and `org` to a DataFrame with `builder_pubkey` and `description` columns."""
    label = org_label("alias_org", "description", "builder_pubkey")
    return with_alias(df, aliases).withColumn("org", label)


def resolve_orgs(builders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return (builder_pubkey, description, org, label_source) for each distinct registry row."""
    source = label_source("alias_org", "description").alias("label_source")
    labelled = with_org(registered(builders).distinct(), aliases)
    return labelled.select("builder_pubkey", "description", "org", source)


def get_org_memberships(builders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct (builder_pubkey, org) pairs."""
    return _get_key_org_pairs(builders, aliases).distinct()


def get_primary_orgs(builders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one (builder_pubkey, org, n_orgs) row per key, using the `org` that sorts first."""
    return (
        _get_key_org_pairs(builders, aliases)
        .groupBy("builder_pubkey")
        .agg(F.min("org").alias("org"), F.count_distinct("org").alias("n_orgs"))
    )


def _get_key_org_pairs(builders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return (builder_pubkey, org) pairs, possibly with duplicates."""
    label = org_label("alias_org", "description", "builder_pubkey").alias("org")
    return with_alias_dedup_on_shuffle(registered(builders), aliases).select(
        "builder_pubkey", label
    )


def with_primary_org(
    counts: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the primary `org` to per-key counts; it is null for unregistered keys."""
    orgs = get_primary_orgs(builders, aliases).drop("n_orgs")
    return counts.join(broadcast_if_small(orgs), "builder_pubkey", "left")


def join_counts_to_orgs(counts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Left join `counts` to `orgs`, with one row per match; unmatched keys get a null `org`."""
    return fan_out_join(counts, orgs.select("builder_pubkey", "org"), "builder_pubkey")


def sum_blocks_by_org(
    counts: DataFrame, orgs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-key counts to (*by, org, blocks), grouping unmatched keys under null."""
    return (
        join_counts_to_orgs(counts, orgs)
        .groupBy(*by, "org")
        .agg(F.sum("blocks").alias("blocks"))
    )
