"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Materialising intermediate tables truncates lineage and lets jobs recover from executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.operators.joins import (
    broadcast_if_small,
    find_hot_keys_from_counts,
    lookup,
)
from blocktally.workspace import materialise

DOUBLINGS_PER_TABLE = 3
EDGES_PER_FILE = 500_000


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve chains of (name, target) links, one per name, to (name, final, hops).

    `final` is the first name with no outgoing link. If the path enters a cycle, `final` is the
    smallest name in the cycle and `hops` is null.

    Uses pointer jumping: each iteration doubles the distance covered from every name. Once that
    exceeds the number of links, every path has either terminated or traversed its entire cycle.
    """
    paths = links.selectExpr(
        "name",
        "target AS reached",
        "1L AS hops",
        "target AS least_seen",
        "false AS ended",
    )
    for iteration in range(1, links.count().bit_length() + 1):
        paths = _join_next_path(paths).selectExpr(
            "name",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "least(least_seen, onward.least_seen) AS least_seen",
            "coalesce(onward.ended, true) AS ended",
        )
        if iteration % DOUBLINGS_PER_TABLE == 0:
            paths = materialise(paths)
    return materialise(
        _join_next_path(paths).selectExpr(
            "name",
            "if(ended, reached, onward.least_seen) AS final",
            "if(ended, int(hops), NULL) AS hops",
        )
    )


def _join_next_path(paths: DataFrame) -> DataFrame:
    """Self-join to add `onward`, the path that starts at each path's current endpoint."""
    next_paths = paths.selectExpr("name AS reached", "struct(*) AS onward")
    return paths.join(broadcast_if_small(next_paths), "reached", "left")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the endpoints of undirected (node, neighbour) edges.

    Each component is labelled with one of its nodes. Nodes with only a self-loop are excluded.

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020): each node merges into its first neighbour under some
    ordering. A random ordering removes a constant fraction of the nodes, even on long chains, but
    only half of a hub's leaves, so alternate iterations order by descending degree instead.
    """
    symmetric = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    edges = materialise(_distinct_non_loop_edges(symmetric))
    mappings = []
    while n_edges := edges.count():
        n_files = -(-n_edges // EDGES_PER_FILE)
        degrees = edges.groupBy("node").count()
        hot_keys = find_hot_keys_from_counts(degrees, "node")
        if len(mappings) % 2:
            weighted = edges.withColumn("count", F.lit(0))
        else:
            weighted = lookup(edges, degrees, "node", hot_keys)
        mappings.append(
            materialise(_choose_leaders(weighted, seed=len(mappings)).coalesce(n_files))
        )
        edges = materialise(
            _contract_edges(edges, mappings[-1], hot_keys).coalesce(n_files)
        )
    components = edges.selectExpr("node", "node AS component")
    for leaders in reversed(mappings):
        joined = lookup(
            leaders, components.withColumnRenamed("node", "leader"), "leader"
        )
        components = materialise(
            joined.selectExpr("node", "nvl(component, leader) AS component")
        )
    return components


def _distinct_non_loop_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != neighbour").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader), choosing the highest `count` among each node and its neighbours.

    Ties are broken by a seeded hash.
    """
    candidates = edges.selectExpr(
        "explode(array(node, neighbour)) AS voter",
        f"struct(-count AS weight, xxhash64({seed}, node) AS draw, node) AS bid",
    )
    return candidates.groupBy(candidates.voter.alias("node")).agg(
        F.min("bid").node.alias("leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Map both endpoints of each edge to their leaders, swapping endpoints between the joins."""
    for _ in range(2):
        edges = lookup(edges, leaders, "node", hot_keys)
        edges = edges.selectExpr("neighbour AS node", "leader AS neighbour")
    return _distinct_non_loop_edges(edges)
