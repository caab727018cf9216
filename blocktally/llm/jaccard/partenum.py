"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes and a small Hamming distance. For each size band, the shingle
domain is hash-partitioned into groups, and each group into `parts`. The number of groups ensures
that two similar sets differ by at most `tolerated` shingles in at least one group. They then agree
on all other parts of that group, and every such subset of parts is enumerated as a signature.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.llm.batches import (
    Batches,
    enumerate_runs,
    lengths_to_offsets,
    slice_batches,
)
from blocktally.llm.documents import find_duplicates
from blocktally.llm.hashing import mix64
from blocktally.llm.jaccard.shingles import SHINGLE_WORDS, ShingleSets

_BYTES_PER_SHINGLE = 16


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for matching shingle sets at a Jaccard similarity of at least `percent`.

    Each shingle has `shingle_words` words. The other settings affect only performance. `spare`
    multiplies the minimum number of groups, so that a set can drop its most frequent signatures,
    such as those of empty parts or boilerplate.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    parts: int = 3
    tolerated: int = 1
    spare: float = 1.4

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 <= self.tolerated < self.parts):
            raise ValueError("Choose 0 < percent <= 100 and 0 <= tolerated < parts")
        if self.shingle_words < 1 or self.spare < 1:
            raise ValueError("Neither shingle_words nor spare may be less than 1")

    def links(self, overlap, size, other_size):
        """Check if two sets meet the similarity threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signatures(self, sets: ShingleSets) -> dict[str, np.ndarray]:
        """Return all signatures of non-empty sets, with their `row`, `band`, `slack` and `index`.

        Band b covers pairs whose smaller set has up to 2**b shingles. A set emits signatures in the
        band of every possible match no larger than itself. `slack` is the number of differences
        required to invalidate all those signatures, in excess of what exactness requires.
        """
        sizes = sets.sizes()
        max_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * self.percent // 100))
        row, band_offset = enumerate_runs(max_band - min_band + 1)
        band = max_band[row] - band_offset
        size = sizes[row]
        band_limit = 1 << band
        diffs_per_group = self.tolerated + 1
        max_distance = self._max_distance(band_limit, band_limit * 100 // self.percent)
        n_groups = np.ceil(self.spare * (max_distance + 1) / diffs_per_group).astype(
            np.int64
        )
        max_match_size = np.where(
            band_offset == 0, size * 100 // self.percent, band_limit
        )
        slack = (
            n_groups * diffs_per_group - self._max_distance(size, max_match_size) - 1
        )

        set_band_idx, shingle_idx = enumerate_runs(size)
        shingles = sets.hashes[sets.offsets[row][set_band_idx] + shingle_idx]
        n_parts = n_groups * self.parts
        part_idx = (
            lengths_to_offsets(n_parts)[set_band_idx]
            + (shingles >> 1).view(np.int64) % n_parts[set_band_idx]
        )
        part_hashes = np.zeros(n_parts.sum(), np.uint64)
        np.add.at(part_hashes, part_idx, shingles)

        subsets = list(combinations(range(self.parts), self.parts - self.tolerated))
        projections = (
            part_hashes.reshape(-1, self.parts)[:, subsets].sum(axis=2).ravel()
        )
        set_band_idx, signature_idx = enumerate_runs(n_groups * len(subsets))
        salt = mix64((band[set_band_idx] << 40 | signature_idx).view(np.uint64))
        return {
            "row": row[set_band_idx],
            "band": band[set_band_idx].astype(np.int32),
            "slack": slack[set_band_idx].astype(np.int32),
            "index": signature_idx.astype(np.int32),
            "signature": (projections + salt).view(np.int64),
        }

    def losses(self) -> list[int]:
        """Return the slack consumed by each successive signature dropped from a group.

        Each value is the decrease in the number of differences required to invalidate all of the
        group's remaining signatures.
        """
        subset_size = self.parts - self.tolerated
        diffs_to_invalidate = [
            min(
                n
                for n in range(self.parts + 1)
                if comb(self.parts - n, subset_size) <= n_dropped
            )
            for n_dropped in range(comb(self.parts, subset_size) + 1)
        ]
        return [before - after for before, after in pairwise(diffs_to_invalidate)]

    def _max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def find_candidate_cells(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Group (set_id, priority, shingles) rows into candidate cells, returned as (pivot, set_id).

    A signature's pivot is the set with the lowest `priority` value among those that share it. A
    cell contains the other sets of all signatures with the same pivot. There are no false
    negatives: two similar sets either share a cell, or one is the other's pivot.

    As in prefix filtering, each set drops its most frequent signatures first, as long as
    invalidating the rest requires more differences than it can have with a similar set. All sets
    use the same order, so two similar sets both keep the rarest signature they share.
    """

    def compute_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "shingles", _BYTES_PER_SHINGLE):
            columns = scheme.signatures(ShingleSets.from_arrow(batch["shingles"]))
            row = columns.pop("row")
            yield pa.record_batch(
                {n: batch[n].take(row) for n in ("set_id", "priority")} | columns
            )

    signatures = sets.mapInArrow(
        compute_signatures,
        "set_id long, priority long, band int, slack int, index int, signature long",
    )
    shared_signatures = find_duplicates(
        signatures, "signature", F.min_by("set_id", "priority").alias("pivot")
    )
    losses = scheme.losses()
    frequency_window = Window.orderBy(F.desc("count"), "index")
    rank_in_group = F.row_number().over(
        frequency_window.partitionBy("set_id", "band", "group")
    )
    return (
        shared_signatures.repartition("set_id")
        .withColumn("group", F.expr(f"index div {len(losses)}"))
        .withColumn("loss", F.element_at(F.lit(losses), rank_in_group))
        .withColumn(
            "lost", F.sum("loss").over(frequency_window.partitionBy("set_id", "band"))
        )
        .filter("lost > slack AND set_id != pivot")
        .select("pivot", "set_id")
        .distinct()
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(62), sizes)
