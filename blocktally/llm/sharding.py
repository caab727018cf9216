"""Sharding with a fixed number of virtual slots.

Each document's text hashes permanently to one of a few thousand slots, and a small persisted map
assigns each slot to a shard. Rebalancing updates that map, so only documents in reassigned slots
have to move, and duplicate texts stay co-located.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.filesystem import FileSystem
from blocktally.llm.documents import DOC_KEY, key_columns, sanitised_text
from blocktally.operators.joins import broadcast_if_small
from blocktally.workspace import materialise

N_SLOTS = 4096
ROW_OVERHEAD = 16
FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    `split_groups` holds the digests of texts whose duplicates exceed the target shard size, so it
    has fewer entries than there are shards. These are salted by id to spread them across slots.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    split_groups: list[int]

    def slot(self, sort_key: Column, digest: Column) -> Column:
        """Return the virtual slot for a document key."""
        salt = F.when(digest.isin(self.split_groups), sort_key)
        return F.pmod(F.xxhash64(digest, salt), len(self.shard_of_slot)).cast("int")

    def shard(self, sort_key: Column, digest: Column) -> Column:
        """Return the shard for a document key."""
        slot_to_shard = F.split(
            F.lit(",".join(map(str, self.shard_of_slot))), ","
        ).cast("array<int>")
        return slot_to_shard[self.slot(sort_key, digest)]


def document_size() -> Column:
    """Return the text size in UTF-8 bytes (0 for null) plus `ROW_OVERHEAD`."""
    return F.octet_length(sanitised_text()).cast("long") + ROW_OVERHEAD


class ShardedCorpus:
    """A directory holding every version of the slot map and the shards written for each.

    All rows are stored, including duplicates. Null and empty texts form one duplicate group, and
    rows with a null id sort last in their file. Input columns named `virtual_slot`, `position` or
    `shard` are overwritten. An empty table produces a complete map and empty shards.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)

    def slot_map(self, version: int | None = None) -> SlotMap | None:
        """Load a version of the slot map. Defaults to the latest, or None if there are no versions."""
        name = (
            f"{version:06d}.json" if version else self._files.last_name("maps/*.json")
        )
        return (
            SlotMap(**json.loads(self._files.read_text(f"maps/{name}")))
            if name
            else None
        )

    def rebalance(
        self, docs: DataFrame, n_shards: int, n_slots: int = N_SLOTS
    ) -> SlotMap:
        """Save a new slot map version that balances `docs` across the shards by byte size.

        `n_slots` applies only to the first version. Only aggregated sizes reach the driver.
        """
        previous_map = self.slot_map() or SlotMap(0, 0, [-1] * n_slots, [], [])
        n_slots = len(previous_map.shard_of_slot)
        if not 0 < n_shards <= n_slots:
            raise ValueError(f"Choose between 1 and {n_slots} shards")
        sizes = materialise(docs.select(*key_columns(), document_size().alias("size")))
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        groups = sizes.groupBy("digest").agg(F.sum("size").alias("size"))
        oversized = groups.filter(F.col("size") > total_bytes / n_shards).collect()
        draft_map = replace(
            previous_map, split_groups=sorted(group.digest for group in oversized)
        )
        bytes_by_slot = dict(
            sizes.groupBy(draft_map.slot(*map(F.col, DOC_KEY))).sum("size").collect()
        )
        slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
        assignments = assign_slots(slot_bytes, previous_map.shard_of_slot, n_shards)
        new_map = SlotMap(
            previous_map.version + 1,
            n_shards,
            assignments,
            slot_bytes,
            draft_map.split_groups,
        )
        self._files.create_text(
            f"maps/{new_map.version:06d}.json", json.dumps(asdict(new_map))
        )
        return new_map

    def write(
        self, docs: DataFrame, slot_map: SlotMap, file_bytes: int = FILE_BYTES
    ) -> DataFrame:
        """Write `docs` partitioned by shard and return the stored data.

        Adds `virtual_slot`, `shard` and `position`, a contiguous zero-based row index per shard.
        Rows are numbered in partitions of about `file_bytes` to avoid a single task per shard.
        """
        n_parts = sum(slot_map.slot_bytes) // (slot_map.n_shards * file_bytes) + 1
        sort_key, digest = map(F.col, DOC_KEY)
        row_struct = F.struct("*").alias("row")
        routed = docs.drop("virtual_slot", "position", "shard").select(
            *key_columns(), row_struct
        )
        routed = routed.withColumns(
            {
                "shard": slot_map.shard(sort_key, digest),
                "part": F.pmod(F.xxhash64(*DOC_KEY), n_parts),
            }
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("shard").orderBy("part")
        )
        part_counts = routed.groupBy("shard", "part").count()
        part_counts = materialise(
            part_counts.withColumn("rows_before", cumulative_count - F.col("count"))
        )
        part_row_number = F.row_number().over(
            Window.partitionBy("shard", "part").orderBy(*DOC_KEY)
        )
        numbered = (
            routed.withColumn("in_part", part_row_number)
            .join(broadcast_if_small(part_counts), ["shard", "part"])
            .select(
                "row.*",
                slot_map.slot(sort_key, digest).alias("virtual_slot"),
                F.expr("rows_before + in_part - 1 AS position"),
                "shard",
            )
        )
        output_path = f"{self.path}/shards/{slot_map.version:06d}"
        numbered.write.partitionBy("shard").parquet(output_path, compression="zstd")
        return self.spark.read.schema(numbered.schema).parquet(output_path)


def assign_slots(
    slot_bytes: Sequence[int], previous_assignments: Sequence[int], n_shards: int
) -> list[int]:
    """Assign slots to shards, balancing bytes while limiting changes to `previous_assignments`.

    Each shard keeps its slots, largest first, as long as they fit its target load. The remaining
    slots are assigned, largest first, to the least loaded shard. A second pass moves small slots
    off shards overloaded by a large slot. Empty slots count as one byte so they are distributed too.
    """
    weights = [size + 1 for size in slot_bytes]
    return _rebalance_slots(
        weights, _rebalance_slots(weights, previous_assignments, n_shards), n_shards
    )


def _rebalance_slots(
    weights: list[int], previous_assignments: Sequence[int], n_shards: int
) -> list[int]:
    target_load = sum(weights) / n_shards
    assignments = list(previous_assignments)
    loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(range(len(weights)), key=lambda slot: -weights[slot]):
        shard, weight = assignments[slot], weights[slot]
        if 0 <= shard < n_shards and loads[shard] + weight <= max(target_load, weight):
            loads[shard] += weight
        else:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], assignments[slot]))
    return assignments
