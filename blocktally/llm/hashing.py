"""Vectorised 64-bit hashing of words and word sequences over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blocktally.llm.batches import enumerate_runs, lengths_to_offsets, unpack

WHITE_SPACE = b" \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Byte positions are relative to the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run between consecutive `offsets` modulo 2**64. Empty runs sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive hash for each span of `hashes`. Spans may overlap."""
    run_ids, positions = enumerate_runs(lengths)
    terms = mix64(
        hashes[starts[run_ids] + positions]
        + (positions + 1).view(np.uint64) * GOLDEN_GAMMA
    )
    return sum_runs(terms, lengths_to_offsets(lengths))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> HashedWords:
    """Split texts on ASCII `separators` and hash each word, lowercasing only ASCII letters."""
    data, offsets = unpack(texts, np.uint8)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalised, np.uint8, len(data) + 1) != ord(" ")
    prev_in_word = np.concatenate(([False], in_word[:-1]))
    is_start = in_word > prev_in_word
    is_end = in_word < prev_in_word
    is_start[offsets], is_end[offsets] = in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    hashes = _hash_bytes(normalised, starts, ends - starts)
    return HashedWords(hashes, starts, ends, np.searchsorted(starts, offsets))


def _hash_bytes(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in the first chunk."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - n_remaining, 0)).view(np.uint64)
        return mix64(
            (chunks[positions] << excess_bits)
            + n_remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    run_ids, chunk_idx = enumerate_runs(n_extra_chunks)
    word_idx = long_word_idx[run_ids]
    byte_offsets = 8 * (chunk_idx + 1)
    extra_hashes = hash_chunks(
        starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
    )
    hashes[long_word_idx] += sum_runs(extra_hashes, lengths_to_offsets(n_extra_chunks))
    return hashes
