"""Enrich deliveries with organisation labels from the registry, for use by analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.times import utc_date
from blocktally.operators.joins import find_hot_keys, is_broadcastable
from blocktally.plans.registry.orgs import get_primary_orgs
from blocktally.sinks import VersionedTable
from blocktally.workspace import materialise

SCHEMA = """
    delivery_id bigint, builder_pubkey string, inserted_at timestamp, insert_date date,
    org string, n_orgs bigint
"""


def label_deliveries(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Deduplicate deliveries and add each builder key's primary `org` and org count.

    This joins unaggregated deliveries to a registry that may be too large to broadcast, yet
    shuffles each row only once. The number of hot keys is bounded, so their labels are broadcast.
    The other rows are repartitioned by the join key, so deduplication and the join share a shuffle.
    """
    join_key = "builder_pubkey"
    df = deliveries.select("delivery_id", "builder_pubkey", "inserted_at")
    orgs = get_primary_orgs(builders, aliases)
    if is_broadcastable(orgs):
        labelled = df.distinct().join(F.broadcast(orgs), join_key, "left")
    else:
        hot_keys = F.broadcast(materialise(find_hot_keys(deliveries, join_key)))
        hot_orgs = get_primary_orgs(
            builders.join(hot_keys, join_key, "left_semi"), aliases
        )
        flagged = df.join(hot_keys, join_key, "left")
        is_hot = F.isnotnull("n_salts") | F.isnull(join_key)
        hot_rows = (
            flagged.filter(is_hot)
            .distinct()
            .join(F.broadcast(hot_orgs), join_key, "left")
        )
        cold_rows = (
            flagged.filter(~is_hot)
            .repartition(join_key)
            .distinct()
            .join(orgs, join_key, "left")
        )
        labelled = hot_rows.union(cold_rows).drop("n_salts")
    return labelled.fillna({"n_orgs": 0}).withColumn(
        "insert_date", utc_date("inserted_at")
    )


def publish_labelled_deliveries(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame, path: str
) -> VersionedTable:
    """Overwrite the table at `path` with the labelled deliveries, partitioned by `insert_date`."""
    table = VersionedTable(deliveries.sparkSession, path, SCHEMA, "insert_date")
    table.overwrite(label_deliveries(deliveries, builders, aliases))
    return table
