"""Sample deliveries deterministically and estimate organisation shares from the sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.shares import percent
from blocktally.operators.counting import with_total
from blocktally.operators.joins import broadcast_if_small
from blocktally.plans.registry.orgs import with_primary_org
from blocktally.workspace import materialise

ONE_IN = 10


def draw_sample(
    deliveries: DataFrame, sample_interval: int = ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample rows with probability 1 / `sample_interval`; `copies` is each row's sampled count.

    Sampling hashes the delivery ID, so it is deterministic across row orders and retries.
    Duplicates share a hash and would otherwise be included or excluded together. They are instead
    counted and sampled systematically at `sample_interval`, from a hash-derived offset.

    Only sampled rows are shuffled with all their columns. Most are selected by hash during the
    scan; the few selected because of their duplicate count are found by aggregating IDs only.
    """
    offset_sql = f"pmod(xxhash64({seed}, delivery_id), {sample_interval})"
    is_hash_selected = F.expr(f"{offset_sql} = {sample_interval - 1}")
    sampled_count = F.expr(f"(count(*) + {offset_sql}) div {sample_interval} AS copies")
    remaining = deliveries.filter(~is_hash_selected)
    sampled_duplicate_ids = materialise(
        remaining.groupBy("delivery_id").agg(sampled_count).filter("copies > 0")
    )
    return (
        deliveries.filter(is_hash_selected)
        .unionByName(
            remaining.join(
                broadcast_if_small(sampled_duplicate_ids), "delivery_id", "left_semi"
            )
        )
        .groupBy(*deliveries.columns)
        .agg(sampled_count)
    )


def estimate_org_share(
    sample: DataFrame,
    builders: DataFrame,
    aliases: DataFrame,
    sample_interval: int = ONE_IN,
) -> DataFrame:
    """Return (org, sample_blocks, est_blocks, est_pct). Null and unknown keys map to a null org."""
    builder_counts = sample.groupBy("builder_pubkey").agg(
        F.sum("copies").alias("n_rows")
    )
    counts_with_org = with_primary_org(builder_counts, builders, aliases)
    org_counts = counts_with_org.groupBy("org").agg(F.sum("n_rows").alias("blocks"))
    return with_total(org_counts, builder_counts).select(
        "org",
        F.col("blocks").alias("sample_blocks"),
        (F.col("blocks") * sample_interval).alias("est_blocks"),
        percent("blocks", "total").alias("est_pct"),
    )
