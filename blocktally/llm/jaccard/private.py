"""Count each set's private shingles, which occur in no other document.

Private shingles cannot overlap with any other set, so their count alone prunes most of a corpus.
Finding them requires shuffling every shingle, so each is packed into six bytes: part of the hash,
and the row index of its owner within a slice of documents. A shingle is shuffled once per slice,
regardless of its frequency. Hash collisions and task retries can only lower a count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blocktally.llm.batches import (
    Batches,
    mark_run_starts,
    lengths_to_offsets,
    pack,
    slice_batches,
    unpack,
)
from blocktally.llm.hashing import hash_sequences
from blocktally.llm.jaccard.shingles import ShingleSets

SHINGLES_PER_RANGE = 1 << 20
RANGES_PER_PARTITION = 4
_MULTIPLE_OWNERS = 0xFFFF


def count_private_shingles(texts: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return (set_id, n_private) for each row of `texts`, where `n_private` is a lower bound.

    `n_shingles` is the total number of shingles in `texts`.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(
        n_shingles // SHINGLES_PER_RANGE, RANGES_PER_PARTITION * n_partitions
    )
    slice_schema = "slice long, roster binary, owners binary"
    return (
        texts.select("text")
        .mapInArrow(
            partial(_partition_by_hash_range, width=width, n_ranges=n_ranges),
            f"{slice_schema}, hash_range long, keys binary",
        )
        .groupBy("hash_range")
        .applyInArrow(_keep_sole_owners, slice_schema)
        .groupBy("slice")
        .applyInArrow(_count_by_owner, "set_id long, n_private long")
    )


def _partition_by_hash_range(batches: Batches, width: int, n_ranges: int) -> Batches:
    """Yield one row per slice and hash range. One row per slice stores the set ids in `roster`."""
    for batch in slice_batches(batches):
        sets = ShingleSets.of_texts(batch["text"], width)
        if not len(sets.hashes):
            continue
        set_ids, set_idx = sets.ids(), sets.holders()
        is_first_occurrence = np.zeros(len(set_ids), bool)
        is_first_occurrence[np.unique(set_ids, return_index=True)[1]] = True
        # Pack the shingle hash into the high 48 bits and its set's row index into the low 16.
        entries = sets.hashes >> 16 << 16 | set_idx.view(np.uint64)
        entries = np.sort(entries[is_first_occurrence[set_idx]])

        is_run_start = mark_run_starts(entries >> 16)
        owners = np.where(
            _find_singleton_runs(is_run_start),
            entries.astype(np.uint16),
            _MULTIPLE_OWNERS,
        )[is_run_start]
        entries = entries[is_run_start]
        hash_ranges = (entries >> 32) * n_ranges >> 32
        offsets = np.append(
            np.flatnonzero(mark_run_starts(hash_ranges)), len(hash_ranges)
        )

        (slice_id,) = hash_sequences(
            set_ids.view(np.uint64), np.array([0]), np.array([len(set_ids)])
        )
        packed_set_ids = [None] * (len(offsets) - 1)
        packed_set_ids[int(slice_id) % len(packed_set_ids)] = set_ids.tobytes()
        yield pa.record_batch(
            {
                "slice": np.full(len(packed_set_ids), slice_id).view(np.int64),
                "roster": packed_set_ids,
                "owners": pack(owners, offsets),
                "hash_range": hash_ranges[offsets[:-1]].view(np.int64),
                "keys": pack((entries >> 16).astype(np.uint32), offsets),
            }
        )


def _keep_sole_owners(rows: pa.Table) -> pa.Table:
    keys, offsets = unpack(rows["keys"], np.uint32)
    owners, _ = unpack(rows["owners"], np.uint16)
    entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_private = owners != _MULTIPLE_OWNERS
    is_private[
        entries[~_find_singleton_runs(mark_run_starts(entries >> 32))].astype(np.uint32)
    ] = False
    private_owners = pack(owners[is_private], lengths_to_offsets(is_private)[offsets])
    return rows.select(["slice", "roster"]).append_column("owners", private_owners)


def _count_by_owner(rows: pa.Table) -> pa.Table:
    set_ids, _ = unpack(rows["roster"].drop_null()[:1], np.int64)
    counts = np.bincount(unpack(rows["owners"], np.uint16)[0], minlength=len(set_ids))
    return pa.table({"set_id": set_ids, "n_private": counts[: len(set_ids)]})


def _find_singleton_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of length one, given a mask of run starts."""
    return is_run_start & np.append(is_run_start[1:], True)
