"""Group near-duplicate documents with a Jaccard similarity self-join.

Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented
by its set of distinct shingles; a text shorter than the shingle width forms a single shingle. A
null, empty or blank text has an empty set and matches nothing.

1. Deduplicate documents with identical sets, keeping the earliest.
2. Prune sets with too many private shingles to reach the similarity threshold (`private`).
3. Group the rest into candidate cells by signature (`partenum`) and compare them (`verify`).
4. Compute the connected components of the similar pairs by graph contraction.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.llm.batches import Batches, slice_batches
from blocktally.llm.documents import (
    DOC_KEY,
    key_columns,
    select_keyed_texts,
    sanitised_text,
)
from blocktally.llm.jaccard.partenum import PartEnum, find_candidate_cells
from blocktally.llm.jaccard.private import count_private_shingles
from blocktally.llm.jaccard.shingles import ShingleSets
from blocktally.llm.jaccard.verify import find_similar_pairs, find_spanning_edges
from blocktally.operators.graph import connected_components
from blocktally.operators.joins import lookup
from blocktally.workspace import materialise


class _Candidates(NamedTuple):
    rows: DataFrame
    """(KEY, doc_id, set_id, n_shingles) for each input row."""
    firsts: DataFrame
    """(set_id, first): the (KEY, doc_id) of each non-empty set's earliest document."""
    sets: DataFrame
    """(set_id, priority, reach, shingles), where no partner has more than `reach` shingles."""
    cells: DataFrame


def near_duplicate_groups(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every input row, including duplicates.

    `component_id` is the minimum id in the document's connected component; it is null only if all
    ids in the component are null. Other columns are not read, and empty input returns no rows.
    """
    grouped = _assign_group_leaders(docs, scheme)
    return grouped.select(
        "doc_id", "n_shingles", grouped.leader.doc_id.alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Deduplicate `docs`, returning the earliest document of each near-duplicate group unchanged.

    Each text without words forms its own group. Among rows with the same id and text, the first
    is kept, ordered by the values of the other columns.
    """
    leaders = materialise(
        _assign_group_leaders(docs, scheme)
        .select("leader.*")
        .select(*DOC_KEY)
        .distinct()
    )
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        docs.select(*key_columns(), F.struct("*").alias("row"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .join(leaders, DOC_KEY)
        .select("row.*")
    )


def similar_pairs(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return the similarity join as (doc_id, earlier_id, similarity).

    Exact duplicates are not expanded into all pairs. A document with the same set as an earlier
    one is paired only with the earliest such document, at similarity 1. That earliest document
    represents its duplicates in all pairs between different sets.
    """
    rows, first_docs, sets, cells = _find_candidates(docs, scheme)
    pairs = materialise(find_similar_pairs(cells, sets, scheme))
    for endpoint in ("node", "neighbour"):
        pairs = lookup(pairs, first_docs.toDF(endpoint, f"{endpoint}_first"), endpoint)
    near_duplicates = pairs.selectExpr(
        "greatest(node_first, neighbour_first).doc_id AS doc_id",
        "least(node_first, neighbour_first).doc_id AS earlier_id",
        "similarity",
    )
    is_later = F.struct(*DOC_KEY, "doc_id") > F.col("first")
    exact_duplicates = lookup(rows.distinct(), first_docs, "set_id").filter(is_later)
    return near_duplicates.union(
        exact_duplicates.selectExpr("doc_id", "first.doc_id", "1D")
    )


def _assign_group_leaders(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return (doc_id, n_shingles, leader) for every input row.

    `leader` is the (DOC_KEY, doc_id) of the earliest document in the row's group.
    """
    rows, first_docs, sets, cells = _find_candidates(docs, scheme)
    components = connected_components(find_spanning_edges(cells, sets, scheme))
    linked_sets = materialise(
        first_docs.join(components.withColumnRenamed("node", "set_id"), "set_id")
    )
    leaders = linked_sets.groupBy("component").agg(F.min("first").alias("leader"))
    set_leaders = first_docs.join(
        lookup(linked_sets, leaders, "component").drop("first"), "set_id", "left"
    )
    leader = F.coalesce("leader", "first", F.struct(*DOC_KEY, "doc_id"))
    return lookup(rows, set_leaders, "set_id").select(
        "doc_id", "n_shingles", leader.alias("leader")
    )


def _find_candidates(docs: DataFrame, scheme: PartEnum) -> _Candidates:
    texts = docs.select(
        *key_columns(), F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )
    columns = {"set_id long": ShingleSets.ids, "n_shingles long": ShingleSets.sizes}
    rows = materialise(_with_shingle_columns(texts, scheme, columns))
    n_shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    distinct_sets = materialise(
        rows.select("set_id", "n_shingles", F.struct(*DOC_KEY, "doc_id").alias("first"))
        .unionByName(
            count_private_shingles(texts, scheme.shingle_words, n_shingles), True
        )
        .groupBy("set_id")
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(n_shingles) AS n_shingles"),
            F.expr("coalesce(max(n_private), 0) AS n_private"),
        )
        .filter("n_shingles > 0")
    )
    # The set with the lowest private shingle ratio is the most central in its group, which makes
    # it the best pivot.
    private_ratio = "127 * n_private div n_shingles"
    max_overlap = "(n_shingles - n_private)"
    percent = scheme.percent
    candidates = distinct_sets.filter(
        f"100 * {max_overlap} >= {percent} * n_shingles"
    ).selectExpr(
        "first.place",
        "first.digest",
        "set_id",
        f"shiftleft({private_ratio}, 56) | shiftrightunsigned(set_id, 8) AS priority",
        f"{max_overlap} * {100 + percent} div {percent} - n_shingles AS reach",
    )
    candidate_texts = (
        select_keyed_texts(docs)
        .join(candidates.hint("merge"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .drop(*DOC_KEY)
    )
    sets = materialise(
        _with_shingle_columns(
            candidate_texts, scheme, {"shingles array<long>": ShingleSets.to_arrow}
        )
    )
    first_docs = distinct_sets.select("set_id", "first")
    return _Candidates(
        rows, first_docs, sets, materialise(find_candidate_cells(sets, scheme))
    )


def _with_shingle_columns(
    texts: DataFrame,
    scheme: PartEnum,
    columns: dict[str, Callable[[ShingleSets], np.ndarray | pa.Array]],
) -> DataFrame:
    """Replace `text` with columns computed from its shingle set.

    `columns` maps each column's DDL definition ("name type") to the function that computes it.
    """

    def replace_text_column(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], scheme.shingle_words)
            batch = batch.drop_columns("text")
            for column_ddl, compute in columns.items():
                batch = batch.append_column(
                    column_ddl.split()[0], pa.array(compute(sets))
                )
            yield batch

    passthrough_columns = [
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    ]
    return texts.mapInArrow(
        replace_text_column, ", ".join([*passthrough_columns, *columns])
    )
