"""Sparse, L2-normalised TF-IDF matrix of the overlapping passages in a batch of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blocktally.llm.batches import enumerate_runs, lengths_to_offsets
from blocktally.llm.hashing import WHITE_SPACE, HashedWords, split_words

# A passage is two consecutive blocks of this many words, so each word is in up to two passages.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
TERM_BITS = 20
N_TERMS = 1 << TERM_BITS
_PADDING = N_TERMS
_BLOCKS_IN_CACHE = 512
_GROUP_BLOCKS = 16


def split_alphanumeric_words(texts: pa.Array) -> HashedWords:
    """Tokenise texts into lowercase alphanumeric words."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalised, WHITE_SPACE + string.punctuation.encode())


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id in [0, `N_TERMS`)."""
    return (hashes >> (64 - TERM_BITS)).view(np.int64)


class Vocabulary(NamedTuple):
    """The `idf` weights of all terms plus padding, and the sorted `terms` used as matrix columns."""

    idf: np.ndarray
    terms: np.ndarray


class PassageMatrix:
    """Sparse TF-IDF matrix in which row i is passage `number[i]` of text `text[i]`.

    Out-of-vocabulary terms contribute only to the row norm. Each term is counted once per block,
    because with raw counts stop words would make all passages in a language look similar.
    """

    def __init__(self, words: HashedWords, vocabulary: Vocabulary):
        n_words = np.diff(words.offsets)
        n_blocks = np.where(n_words > 0, np.maximum(-(-n_words // BLOCK_WORDS), 2), 0)
        block_offsets = lengths_to_offsets(n_blocks)
        text_idx, word_idx = enumerate_runs(n_words)
        terms = np.full((block_offsets[-1], BLOCK_WORDS), _PADDING, np.int32)
        terms.ravel()[block_offsets[text_idx] * BLOCK_WORDS + word_idx] = (
            hashes_to_terms(words.hashes)
        )
        terms.sort()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING

        self.text, self.number = enumerate_runs(np.maximum(n_blocks - 1, 0))
        self._first = block_offsets[self.text] + self.number
        self._column_idf = vocabulary.idf[vocabulary.terms, None]
        term_to_column = np.full(N_TERMS + 1, len(vocabulary.terms), np.int32)
        term_to_column[vocabulary.terms] = np.arange(len(vocabulary.terms))
        self._columns = term_to_column[terms]
        squared_norms = np.square(vocabulary.idf[terms]).sum(axis=1, keepdims=True)
        self._lengths = np.sqrt(self._of_passages(squared_norms))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by `dense`, which has one row per vocabulary term."""
        weighted = np.pad(dense * self._column_idf, ((0, 1), (0, 0))).astype(np.float32)
        return self._of_passages(_sum_rows(weighted, self._columns)) / self._lengths

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by `dense`, which has one row per passage."""
        passage_values = np.zeros((len(self._columns) + 2, dense.shape[1]), np.float32)
        passage_values[self._first + 1] = dense / self._lengths
        block_values = passage_values[1:] + passage_values[:-1]

        # Pack each column's block indices into fixed-size groups. Padding points at the last row,
        # which is zero.
        n_columns = len(self._column_idf)
        columns = self._columns.ravel()
        counts = np.bincount(columns, minlength=n_columns)[:n_columns]
        order = np.argsort(columns.astype(np.min_scalar_type(n_columns)), kind="stable")
        group_offsets = lengths_to_offsets(-(-counts // _GROUP_BLOCKS))
        groups = np.full((group_offsets[-1], _GROUP_BLOCKS), len(self._columns))
        column_idx, entry_idx = enumerate_runs(counts)
        blocks = order[: len(column_idx)] // BLOCK_WORDS
        groups.ravel()[group_offsets[column_idx] * _GROUP_BLOCKS + entry_idx] = blocks

        sums = np.zeros((n_columns, dense.shape[1]))
        used_columns = np.flatnonzero(counts)
        sums[used_columns] = np.add.reduceat(
            _sum_rows(block_values, groups), group_offsets[used_columns]
        )
        return sums * self._column_idf

    def _of_passages(self, block_values: np.ndarray) -> np.ndarray:
        return (block_values[:-1] + block_values[1:])[self._first]


def _sum_rows(table: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` indexed by each row of `groups`."""
    sums = np.zeros((len(groups), table.shape[1]), table.dtype)
    for start in range(0, len(sums), _BLOCKS_IN_CACHE):
        chunk = slice(start, start + _BLOCKS_IN_CACHE)
        for row_indices in groups[chunk].T:
            sums[chunk] += table.take(row_indices, axis=0)
    return sums
