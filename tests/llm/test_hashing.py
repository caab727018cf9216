"""Test word splitting and hashing, and batch slicing and packing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from blocktally.llm.batches import pack, slice_batches, unpack
from blocktally.llm.hashing import hash_sequences, split_words


@given(st.lists(st.text("aAbé\x00 \n", max_size=40), max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hashed for _, hashed in pairs})
    )


def test_word_and_sequence_hashes_are_order_sensitive():
    hashes = split_words(pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa " * 2])).hashes
    first, swapped, repeated = hash_sequences(
        hashes, np.array([0, 1, 2]), np.array([2, 2, 2])
    )
    assert hashes[0] != hashes[1] and first == repeated != swapped


def test_slice_batches_limits_size_without_splitting_texts(small_batches):
    texts = ["x" * n for n in (15_000, 4_000, 4_000, 50_000, 0, 1)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert slices == [texts[:2], texts[2:3], texts[3:4], texts[4:]]


def test_packing_round_trips():
    values, offsets = unpack(
        pack(np.arange(5, dtype=np.uint16), [0, 2, 2, 5])[1:], np.uint16
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
