"""Verify the sets in each candidate cell by exact Jaccard similarity.

Every member is compared with the cell's pivot. Members are compared with each other in tiles of two
bounded blocks, so a large cell is spread over many tasks without materialising its pairs as rows.

Most pairs in a large cell are pruned before tiling. Each cell has a `centre`, initially its pivot.
Members marked `settled` are already connected to the centre, and therefore to each other. The rest
are compared only with blocks within their `reach`, the maximum size of a set they could match.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.llm.batches import mark_run_starts
from blocktally.llm.jaccard.partenum import PartEnum
from blocktally.llm.jaccard.shingles import ShingleSets
from blocktally.operators.joins import lookup
from blocktally.workspace import materialise

BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 18
# Shingles in up to this many sets are counted pairwise; more frequent ones use a matrix product.
FEW_HOLDERS = 16
PRODUCT_COLUMNS = 1024
_FRACTIONS = 1 << 30

Pairs = tuple[np.ndarray, np.ndarray]


def find_spanning_edges(
    cells: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return (node, neighbour) edges with the same components as the full similarity graph.

    Settled members need not be compared with each other. A well-connected group of near duplicates
    therefore costs a bounded number of comparisons per member regardless of its size, and just one
    if every member matches the pivot.
    """
    pivot_comparisons = _compare_with_pivots(cells, sets, scheme).drop("similarity")
    members = _recentre_oversized_cells(pivot_comparisons, sets, scheme)
    member_edges = _compare_in_tiles(members, sets, scheme, _spanning_forest).drop(
        "similarity"
    )
    settled = pivot_comparisons.unionByName(members).filter("settled")
    return member_edges.union(settled.select("set_id", "centre"))


def find_similar_pairs(
    cells: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return one (node, neighbour, similarity) row for each pair of similar sets."""
    members = _compare_with_pivots(cells, sets, scheme)
    unsettled = members.withColumn("settled", F.lit(False))
    member_edges = _compare_in_tiles(
        unsettled, sets, scheme, lambda m: np.triu(m).nonzero()
    )
    endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    edges = member_edges.union(
        members.filter("settled").select("set_id", "pivot", "similarity")
    )
    return edges.selectExpr(*endpoints, "similarity").distinct()


def _compare_with_pivots(
    cells: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    pivots = sets.select(sets.set_id.alias("pivot"), sets.shingles.alias("of_pivot"))
    size = F.size("shingles")
    pivot_size = F.size("of_pivot")
    overlap = F.col("overlap")
    return materialise(
        lookup(cells, pivots, "pivot")
        .join(sets, "set_id")
        .withColumn(
            "overlap", F.size(F.array_intersect("shingles", "of_pivot")).cast("long")
        )
        .select(
            "pivot",
            "set_id",
            size.alias("n_shingles"),
            "reach",
            F.col("pivot").alias("centre"),
            scheme.links(overlap, size, pivot_size).alias("settled"),
            (overlap / (size + pivot_size - overlap)).alias("similarity"),
        )
    )


def _recentre_oversized_cells(
    members: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Assign a new centre to cells with more than one block of unsettled members.

    The pivot and one block of the cell form a sample, whose highest-degree set becomes the centre.
    Every other block is compared with the sample once, and a member is settled if a path of any
    length connects it to the centre within that tile. Other cells are returned unchanged.
    """

    def recentre_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        linked, _ = _compare_all_pairs(tile, scheme)
        sample_idx = np.flatnonzero(tile["block"].to_numpy() == 0)
        centre = sample_idx[linked[np.ix_(sample_idx, sample_idx)].sum(axis=1).argmax()]
        roots = _component_roots(linked)
        result = pa.table(
            {name: tile[name] for name in ("pivot", "set_id", "n_shingles", "reach")}
            | {"centre": pa.repeat(tile["set_id"][centre], len(tile))}
            | {"settled": roots == roots[centre]}
        )
        return result.filter(tile["reports"])

    cell_sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum(_block_fraction())).alias("n_blocks"),
        F.sum(F.when(~F.col("settled"), _block_fraction())).alias("unsettled"),
    )
    oversized_cells = materialise(cell_sizes.filter("unsettled > 1 AND n_blocks > 1"))
    if oversized_cells.isEmpty():
        return members
    annotated = lookup(members, oversized_cells.select("pivot", "n_blocks"), "pivot")
    pivots = oversized_cells.selectExpr(
        "pivot", "pivot AS set_id", "n_blocks", "0L AS block"
    )
    recentred = (
        annotated.filter("n_blocks IS NOT NULL")
        .withColumn("block", F.pmod("set_id", "n_blocks"))
        .unionByName(pivots, allowMissingColumns=True)
        .selectExpr(
            "*",
            "explode(if(block = 0, sequence(1L, n_blocks - 1), array(block))) AS tile",
        )
        .withColumn("reports", F.expr("set_id != pivot AND tile = greatest(block, 1)"))
        .join(sets.select("set_id", "shingles"), "set_id")
        .groupBy("pivot", "tile")
        .applyInArrow(recentre_tile, members.schema)
    )
    return materialise(
        recentred.unionByName(annotated.filter("n_blocks IS NULL").drop("n_blocks"))
    )


def _compare_in_tiles(
    members: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    select_edges: Callable[[np.ndarray], Pairs],
) -> DataFrame:
    """Return the edges that `select_edges` extracts from each tile's adjacency matrix."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        linked, similarities = _compare_all_pairs(tile, scheme)
        src, dst = select_edges(linked)
        ids = tile["set_id"]
        similarity = similarities[src, dst]
        return pa.table(
            {
                "node": ids.take(src),
                "neighbour": ids.take(dst),
                "similarity": similarity,
            }
        )

    return (
        _tiles(members)
        .join(sets.select("set_id", "shingles"), "set_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(compare_tile, "node long, neighbour long, similarity double")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, returning (set_id, pivot, low, high).

    Any two members within each other's `reach` share a tile, unless both are settled. Each block's
    unsettled members probe the blocks of their cell. A tile includes only those members of its two
    blocks that are compatible with the size `bounds` of the other side.
    """

    def compute_block_bounds(df: DataFrame, alias: str) -> DataFrame:
        bounds = "struct(block, count(*) AS n, min(n_shingles) AS smallest, max(reach) AS reach)"
        return (
            df.groupBy("pivot", "block").agg(F.expr(bounds).alias(alias)).drop("block")
        )

    members = materialise(_assign_blocks(members))
    probe_blocks = compute_block_bounds(members.filter("NOT settled"), "seeker")
    tile_sides = (
        lookup(probe_blocks, compute_block_bounds(members, "sought"), "pivot")
        .filter("sought.smallest <= seeker.reach AND seeker.smallest <= sought.reach")
        .filter("sought.block != seeker.block OR sought.n > 1")
        .selectExpr(
            "pivot",
            "least(seeker.block, sought.block) AS low",
            "greatest(seeker.block, sought.block) AS high",
            "stack(2, seeker.block, true, sought, sought.block, false, seeker)"
            " AS (block, seeks, bounds)",
        )
    )
    return (
        members.join(tile_sides, ["pivot", "block"])
        .filter("n_shingles <= bounds.reach AND bounds.smallest <= reach")
        .filter("NOT (seeks AND settled)")
        .select("set_id", "pivot", "low", "high")
        .distinct()
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign a `block` to each member, dropping cells whose members are all settled.

    Members of a cell with the same `settled` flag and size form a layer. Blocks are filled in layer
    order: unsettled first, then by ascending size. Only the layer totals are sorted; a member's
    position within its layer is determined by hash.
    """
    members = members.withColumn("layer", F.struct("pivot", "settled", "n_shingles"))
    layer_window = Window.partitionBy("layer.pivot").orderBy("layer")
    layers = (
        members.groupBy("layer")
        .agg(F.sum(_block_fraction()).alias("room"))
        .withColumn("start", F.sum("room").over(layer_window) - F.col("room"))
        .withColumn("all_settled", F.first("layer.settled").over(layer_window))
        .filter("NOT all_settled")
    )
    block_expr = (
        f"floor(start + room * pmod(set_id, {_FRACTIONS}) / {_FRACTIONS}) AS block"
    )
    return (
        lookup(members, materialise(layers), "layer")
        .filter("room IS NOT NULL")
        .selectExpr("pivot", "set_id", "n_shingles", "reach", "settled", block_expr)
    )


def _block_fraction() -> Column:
    """Return the fraction of a block's capacity that a member occupies."""
    return F.expr(
        f"least(greatest(n_shingles / {BLOCK_SHINGLES}, 1 / {BLOCK_SETS}), 1)"
    )


def _compare_all_pairs(
    tile: pa.Table, scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency and similarity matrices of a tile's sets, excluding self-pairs."""
    shingles = ShingleSets.from_arrow(tile["shingles"].combine_chunks())
    sizes = shingles.sizes()
    overlaps = count_overlaps(shingles)
    np.fill_diagonal(overlaps, 0)
    similarities = overlaps / (sizes[:, None] + sizes - overlaps)
    return scheme.links(overlaps, sizes[:, None], sizes), similarities


def count_overlaps(sets: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of different sets."""
    n_sets = len(sets.offsets) - 1
    order = np.argsort(sets.hashes)
    set_idx = sets.holders()[order]
    shingle_ids = np.cumsum(mark_run_starts(sets.hashes[order]))
    frequencies = np.bincount(shingle_ids)[shingle_ids]
    overlaps = np.zeros((n_sets, n_sets), np.int64)

    is_rare = (frequencies > 1) & (frequencies <= FEW_HOLDERS)
    row_idx = set_idx[is_rare]
    rare_shingle_ids = shingle_ids[is_rare]
    for shift in range(1, frequencies[is_rare].max(initial=0)):
        is_same_shingle = rare_shingle_ids[shift:] == rare_shingle_ids[:-shift]
        np.add.at(
            overlaps,
            (row_idx[shift:][is_same_shingle], row_idx[:-shift][is_same_shingle]),
            1,
        )
    overlaps = overlaps + overlaps.T

    is_frequent = frequencies > FEW_HOLDERS
    row_idx = set_idx[is_frequent]
    col_idx = np.cumsum(mark_run_starts(shingle_ids[is_frequent])) - 1
    for start_col in range(0, col_idx.max(initial=-1) + 1, PRODUCT_COLUMNS):
        entries = slice(
            *np.searchsorted(col_idx, [start_col, start_col + PRODUCT_COLUMNS])
        )
        incidence = np.zeros((n_sets, PRODUCT_COLUMNS), np.float32)
        incidence[row_idx[entries], col_idx[entries] - start_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _component_roots(linked: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.where(linked.any(axis=1), -1, np.arange(len(linked)))
    for start in np.flatnonzero(roots < 0):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    return roots


def _spanning_forest(linked: np.ndarray) -> Pairs:
    """Return an edge from every non-root node to the root of its component."""
    roots = _component_roots(linked)
    nodes = np.flatnonzero(roots != np.arange(len(roots)))
    return nodes, roots[nodes]
