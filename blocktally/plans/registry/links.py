"""Entity resolution for builder names and keys, using alias chains and shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.operators.counting import count_by_builder
from blocktally.operators.fence import fence
from blocktally.operators.graph import connected_components, resolve_chains
from blocktally.operators.joins import lookup
from blocktally.plans.registry.orgs import with_alias_dedup_on_shuffle, registered
from blocktally.rules import REMAINDER_LABEL
from blocktally.workspace import checkpoint


def count_blocks_by_alias_chain(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve aliases transitively and count blocks per description and final organisation.

    Returns (description, final_org, hops, blocks, org_blocks). `blocks` covers the description's
    keys and `org_blocks` covers all distinct keys that resolve to `final_org`. A chain that ends
    in a cycle resolves to the cycle's minimum name and has null `hops`.
    """
    alias_edges = aliases.selectExpr("description AS name", "alias_org AS target")
    chains = resolve_chains(alias_edges).withColumnRenamed("name", "description")
    named_builders = (
        builders.select("builder_pubkey", "description")
        .filter("description != ''")
        .distinct()
    )
    resolved_builders = lookup(named_builders, chains, "description")
    entries = checkpoint(
        lookup(
            resolved_builders, count_by_builder(deliveries), "builder_pubkey"
        ).selectExpr(
            "builder_pubkey",
            "description",
            "coalesce(final, description) AS final_org",
            "if(final IS NULL, 0, hops) AS hops",
            "coalesce(blocks, 0) AS blocks",
        )
    )
    org_totals = (
        entries.select("final_org", "builder_pubkey", "blocks")
        .distinct()
        .groupBy("final_org")
        .agg(F.sum("blocks").alias("org_blocks"))
    )
    return (
        entries.groupBy("description", "final_org", "hops")
        .agg(F.sum("blocks").alias("blocks"))
        .join(org_totals, "final_org")
        .select("description", "final_org", "hops", "blocks", "org_blocks")
    )


def find_operator_clusters(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame, changes: DataFrame
) -> DataFrame:
    """Cluster builder keys that are connected by shared names.

    Returns (builder_pubkey, cluster_key, n_keys, cluster_blocks). To avoid generating key pairs,
    each key uses its minimum name as an anchor and adds edges from it to the key's other names.
    The graph therefore contains only names, and a name with millions of keys is a single node.
    """
    names = fence(_get_historical_names(builders, aliases, changes))
    anchors = fence(names.groupBy("builder_pubkey").agg(F.min("name").alias("anchor")))
    edges = lookup(names, anchors, "builder_pubkey")
    components = connected_components(
        edges.selectExpr("anchor AS node", "name AS neighbour")
    )
    members = checkpoint(
        lookup(anchors, components.toDF("anchor", "component"), "anchor")
        .join(count_by_builder(deliveries), "builder_pubkey", "left")
        .selectExpr(
            "builder_pubkey",
            "coalesce(component, anchor) AS cluster",
            "coalesce(blocks, 0) AS blocks",
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min("builder_pubkey").alias("cluster_key"),
        F.count("*").alias("n_keys"),
        F.sum("blocks").alias("cluster_blocks"),
    )
    # Unnamed builders have a null join key, which never matches, so each is a singleton cluster.
    return lookup(members, clusters, "cluster").selectExpr(
        "builder_pubkey",
        "coalesce(cluster_key, builder_pubkey) AS cluster_key",
        "coalesce(n_keys, 1) AS n_keys",
        "coalesce(cluster_blocks, blocks) AS cluster_blocks",
    )


def _get_historical_names(
    builders: DataFrame, aliases: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return distinct past and current (builder_pubkey, name) pairs, with null for placeholders."""
    entries = registered(builders).union(
        registered(changes.filter("change_type = 'upsert'"))
    )
    is_valid_name = (F.trim("description") != "") & (
        F.col("description") != REMAINDER_LABEL
    )
    name = F.when(is_valid_name, F.coalesce("alias_org", "description"))
    return (
        with_alias_dedup_on_shuffle(entries, aliases)
        .select("builder_pubkey", name.alias("name"))
        .distinct()
    )
