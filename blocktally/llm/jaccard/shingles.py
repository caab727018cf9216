"""Hashed shingle sets for a batch of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from blocktally.llm.batches import mark_run_starts, enumerate_runs, lengths_to_offsets
from blocktally.llm.hashing import (
    GOLDEN_GAMMA,
    hash_sequences,
    mix64,
    split_words,
    sum_runs,
)

SHINGLE_WORDS = 5


class ShingleSets(NamedTuple):
    """Shingle sets stored as a ragged array, where set i is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> Self:
        """Hash each text's distinct `width`-word shingles.

        A non-empty text with fewer than `width` words produces one shingle of all its words.
        """
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        sizes = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        text_idx, shingle_idx = enumerate_runs(sizes)
        offsets = lengths_to_offsets(sizes)

        rolling_hashes = words.hashes.copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes[:-shift] += words.hashes[shift:]
        hashes = mix64(rolling_hashes[words.offsets[text_idx] + shingle_idx])
        short_idx = np.flatnonzero((n_words > 0) & (n_words < width))
        hashes[offsets[short_idx]] = hash_sequences(
            words.hashes, words.offsets[short_idx], n_words[short_idx]
        )

        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_distinct = mark_run_starts(text_idx, hashes)
        return cls(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        """Build shingle sets from an Arrow list array produced by `to_arrow`."""
        hashes = lists.flatten().to_numpy().view(np.uint64)
        return cls(hashes, lengths_to_offsets(lists.value_lengths().to_numpy()))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list of signed 64-bit integers per set."""
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def holders(self) -> np.ndarray:
        """Return the index of the set that contains each element of `hashes`."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def ids(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        return sum_runs(self.hashes, self.offsets).view(np.int64)
