"""Reconcile deliveries against the chain and against a second node's feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.shares import percent
from blocktally.functions.times import utc_date
from blocktally.operators.joins import lookup
from blocktally.operators.sequences import with_previous_number
from blocktally.plans.registry.orgs import get_primary_orgs
from blocktally.sources.feed import NOTICE_COLUMNS, get_latest_notices
from blocktally.workspace import materialise


def chain_coverage(deliveries: DataFrame) -> DataFrame:
    """Count the relay's delivered blocks and the missing heights preceding them, per `block_date`.

    Each block is counted once, on the UTC date of its earliest delivery, or under a null date if
    none of its deliveries has a timestamp.
    """
    blocks = (
        deliveries.filter("block_number IS NOT NULL")
        .groupBy("block_number")
        .agg(F.min(utc_date("inserted_at")).alias("block_date"))
    )
    gap = F.expr("coalesce(block_number - 1 - previous, 0)")
    return (
        with_previous_number(blocks, "block_number")
        .groupBy("block_date")
        .agg(
            F.count("*").alias("delivered_blocks"),
            F.sum(gap).alias("missed_blocks"),
            F.max(gap).alias("longest_gap"),
        )
        .withColumn(
            "relay_pct", percent("delivered_blocks", "delivered_blocks + missed_blocks")
        )
    )


def contested_blocks(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return a row for each builder key displaced by another key's later delivery of a block.

    `pair_blocks` counts the blocks in which the winner's organisation displaced this key's
    organisation, and `reverse_blocks` counts those with the roles reversed.
    """
    orgs = get_primary_orgs(builders, aliases).drop("n_orgs")
    displacements = _find_displacements(deliveries)
    for side in ("winner", "displaced"):
        displacements = lookup(
            displacements, orgs.toDF(f"{side}_key", f"{side}_org"), f"{side}_key"
        )
    # An array join key is null-safe: a pair matches even if one of its organisations is null.
    displacements = materialise(
        displacements.withColumn("pair", F.array("winner_org", "displaced_org"))
    )
    pair_counts = (
        displacements.groupBy("pair")
        .agg(F.count_distinct("block_number").alias("n"))
        .selectExpr("stack(2, pair, n, 0L, reverse(pair), 0L, n) AS (pair, won, lost)")
        .groupBy("pair")
        .agg(F.sum("won").alias("pair_blocks"), F.sum("lost").alias("reverse_blocks"))
    )
    return lookup(displacements, pair_counts, "pair").select(
        "block_number",
        "n_keys",
        "winner_key",
        "displaced_key",
        "winner_org",
        "displaced_org",
        "pair_blocks",
        "reverse_blocks",
    )


def _find_displacements(deliveries: DataFrame) -> DataFrame:
    """Return block_number, n_keys, winner_key, displaced_key and the displaced key's last_id.

    Few blocks have multiple deliveries, so they are identified by id before shuffling the long
    builder keys.
    """
    valid_deliveries = deliveries.select(
        "block_number", "builder_pubkey", "delivery_id"
    ).dropna()
    is_repeated = F.expr("min(delivery_id) < max(delivery_id) AS is_repeated")
    repeated = materialise(
        valid_deliveries.groupBy("block_number").agg(is_repeated).filter("is_repeated")
    )
    candidates = materialise(
        valid_deliveries.join(repeated, "block_number", "left_semi")
        .groupBy("block_number", F.col("builder_pubkey").alias("displaced_key"))
        .agg(F.max("delivery_id").alias("last_id"))
    )
    winners = candidates.groupBy("block_number").agg(
        F.count("*").alias("n_keys"),
        F.max_by("displaced_key", "last_id").alias("winner_key"),
    )
    return lookup(candidates, winners, "block_number").filter(
        "displaced_key != winner_key"
    )


def feed_agreement(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Count relay-only, feed-only, matching and mismatched deliveries per `insert_date`.

    Each delivery is compared with its latest valid feed notice. The date comes from the relay's
    timestamp, falling back to the feed's.
    """
    relay, notices = (
        df.selectExpr("delivery_id", f"struct(builder_pubkey, inserted_at) AS {source}")
        for source, df in (
            (
                "relay",
                deliveries.select(*NOTICE_COLUMNS).dropDuplicates(["delivery_id"]),
            ),
            ("feed", get_latest_notices(feed)),
        )
    )
    return (
        relay.join(notices, "delivery_id", "full")
        .selectExpr(
            "*",
            "relay IS NOT NULL AND feed IS NOT NULL AS in_both",
            "in_both AND relay.builder_pubkey IS DISTINCT FROM feed.builder_pubkey AS other_key",
            "in_both AND relay.inserted_at IS DISTINCT FROM feed.inserted_at AS other_time",
        )
        .groupBy(
            utc_date("coalesce(relay.inserted_at, feed.inserted_at)").alias(
                "insert_date"
            )
        )
        .agg(
            F.expr("count_if(feed IS NULL) AS relay_only"),
            F.expr("count_if(relay IS NULL) AS feed_only"),
            F.expr("count_if(in_both AND NOT (other_key OR other_time)) AS agreeing"),
            F.expr("count_if(other_key OR other_time) AS differing"),
            F.expr("count_if(other_key) AS key_differs"),
            F.expr("count_if(other_time) AS time_differs"),
        )
    )
