"""Tests for slot assignment, rebalancing and sharded writes."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from blocktally.llm import queries
from blocktally.llm.documents import read_table
from blocktally.llm.sharding import ShardedCorpus, assign_slots
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
)


def assert_contiguous_positions(shards_and_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shards_and_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [39, 40, 41])
def test_rebalancing_equalises_shard_sizes_with_bounded_data_movement(n_shards):
    rng = random.Random(0)
    slot_sizes = [int(rng.lognormvariate(10, 1)) for _ in range(4096)]
    before = assign_slots(slot_sizes, [-1] * 4096, 40)
    after = assign_slots(slot_sizes, before, n_shards)
    shard_sizes = Counter()
    for shard, size in zip(after, slot_sizes):
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    moved_bytes = sum(
        size for size, old, new in zip(slot_sizes, before, after) if old != new
    )
    assert moved_bytes / sum(slot_sizes) < 1.2 * abs(n_shards - 40) / 40 + 0.002


def test_sharding_preserves_all_rows_and_splits_only_oversized_groups(
    large_spark, tmp_path
):
    generator = TextGenerator()
    hot_text = generator.text(100)
    rare_text = generator.text()
    rows = (
        make_numbered_rows(
            [generator.text() for _ in range(200)] + [hot_text] * 100 + [rare_text] * 5
        )
        + make_edge_case_rows()
    )
    docs = documents(large_spark, rows)
    corpus = ShardedCorpus(large_spark, tmp_path)
    first_map = corpus.rebalance(docs, 3)
    sharded_df = corpus.write(docs, first_map, file_bytes=100_000)
    assert_rows(
        sharded_df.select("doc_id", "text", "source", "place"),
        [(*x, "clash") for x in rows],
    )
    sharded_rows = sharded_df.collect()
    assert_contiguous_positions((row.shard, row.position) for row in sharded_rows)
    assert all(
        first_map.shard_of_slot[row.virtual_slot] == row.shard for row in sharded_rows
    )
    assert [
        len({row.shard for row in sharded_rows if row.text == x})
        for x in (hot_text, rare_text)
    ] == [3, 1]

    second_map = corpus.rebalance(docs, 4)
    assert (corpus.slot_map(1), corpus.slot_map(), second_map.version) == (
        first_map,
        second_map,
        2,
    )
    resharded_df = corpus.write(docs, second_map).select(
        "doc_id", "text", "virtual_slot"
    )
    assert_rows(
        resharded_df, [(row.doc_id, row.text, row.virtual_slot) for row in sharded_rows]
    )


def test_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    corpus = ShardedCorpus(spark, tmp_path)
    slot_map = corpus.rebalance(docs, 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert corpus.write(docs, slot_map).collect() == []


def test_sample_data_is_balanced_across_shards(spark, sample_dir):
    rows = queries.shard_assignments(spark, sample_dir).collect()
    texts = {
        row.doc_id: row.text.encode() for row in read_table(spark, sample_dir).collect()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert max(shard_sizes) < 1.02 * min(shard_sizes)
