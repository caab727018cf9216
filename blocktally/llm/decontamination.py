"""Detect benchmark contamination, including paraphrased items, using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark passages by
cosine similarity. The words around each candidate match are then verified against the item by
measuring their in-order overlap and checking whether they contain its answer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blocktally.llm.batches import Batches, broadcast_to_workers, slice_batches
from blocktally.llm.documents import DOC_KEY, annotate_documents, select_keyed_texts
from blocktally.llm.hashing import HashedWords
from blocktally.llm.latent import VECTOR_WEIGHT, fit_basis, inverse_document_frequencies
from blocktally.llm.passages import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    PassageMatrix,
    Vocabulary,
    split_alphanumeric_words,
    hashes_to_terms,
)
from blocktally.workspace import materialise

LEAK_SCHEMA = (
    "place long, digest long, item_id long, overlap double, has_answer boolean"
)
SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and sizing parameters for leak detection.

    `overlap` is the longest common subsequence of an item and the words around a match, as a
    fraction of the item. Words are IDF-weighted so that stop words contribute little. A leak
    requires `min_overlap`, or `min_overlap_with_answer` plus the item's answer verbatim. If an item
    has no answer, its last `closing_words` words are used instead. Items shorter than
    `min_item_words` are ignored.

    IDF computation, latent space fitting and search each cover the full corpus. The benchmark is
    broadcast in blocks of `block_chars` characters, each fitted and searched independently.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    closing_words: int = 4
    min_item_words: int = 5
    min_cosine: float = 0.3
    rank: int = 192
    block_chars: int = 1 << 19


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (item_id, overlap, has_answer) to `docs`.

    `benchmark` has an integer `item_id`, a `text` and an optional `answer`. Case and punctuation
    are ignored. Null and empty texts never match on either side, duplicate items are reported
    once, and an empty benchmark flags no documents. See `documents` for the handling of duplicate
    rows, null ids, column name collisions and empty tables.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    idf = inverse_document_frequencies(texts, texts.count())

    leak_dfs = [spark.createDataFrame([], LEAK_SCHEMA).limit(0)]
    for items in _blocks(benchmark, settings):
        get_detector = broadcast_to_workers(
            spark, LeakDetector(items, idf, texts, settings)
        )
        leak_dfs.append(
            materialise(
                texts.mapInArrow(
                    lambda batches: get_detector().scan(batches), LEAK_SCHEMA
                )
            )
        )
    leak = F.struct("item_id", "overlap", "has_answer")
    leaks_by_doc = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "leaks": F.coalesce(result.leaks, F.array()),
        }

    return annotate_documents(docs, leaks_by_doc, build_columns)


def _blocks(benchmark: DataFrame, settings: LeakSettings) -> Iterator[list[Row]]:
    """Yield eligible benchmark items in blocks, ending each block once it reaches `block_chars`."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    n_words = F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+"))
    items = benchmark.filter(n_words >= max(settings.min_item_words, 1)).select(
        F.col("item_id").cast("long"),
        "text",
        F.coalesce(answer, F.lit("")).alias("answer"),
    )
    block, n_chars = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        n_chars += len(item.text) + len(item.answer)
        if n_chars >= settings.block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


class BenchmarkItem(NamedTuple):
    """A benchmark item's word hashes, word weights (summing to 1) and answer hashes."""

    item_id: int | None
    words: np.ndarray
    weights: np.ndarray
    answer: np.ndarray

    def weight_among(self, region: np.ndarray) -> float:
        """Sum the weights of the item's words found in `region`, a cheap upper bound on `overlap`."""
        region_words = set(region.tolist())
        return self.weights @ [word in region_words for word in self.words.tolist()]

    def overlap(self, region: np.ndarray) -> float:
        """Return the maximum weight of any common subsequence of the item's words and `region`."""
        scores = np.zeros(len(region) + 1)
        for word, weight in zip(self.words, self.weights):
            match_scores = np.where(region == word, scores[:-1] + weight, 0)
            scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], match_scores))
        return round(float(scores[-1]), 6)


class LeakDetector:
    """Detects leaks of one benchmark block using a latent space fitted to the block and `texts`."""

    def __init__(
        self,
        items: list[Row],
        idf: np.ndarray,
        texts: DataFrame,
        settings: LeakSettings,
    ):
        self._settings = settings
        words = split_alphanumeric_words(pa.array([item.text for item in items]))
        answers = split_alphanumeric_words(pa.array([item.answer for item in items]))
        self._items = []
        for item, hashes, answer in zip(
            items, _split_hashes_by_text(words), _split_hashes_by_text(answers)
        ):
            weights = idf[hashes_to_terms(hashes)].astype(float)
            answer = answer if len(answer) else hashes[-settings.closing_words :]
            self._items.append(
                BenchmarkItem(item.item_id, hashes, weights / weights.sum(), answer)
            )

        self._vocabulary = Vocabulary(idf, np.unique(hashes_to_terms(words.hashes)))
        queries = PassageMatrix(words, self._vocabulary)
        self._basis = fit_basis(texts, queries, self._vocabulary, settings.rank)
        self._query_item = queries.text
        self._query_number = queries.number
        vectors = queries.times(self._basis)
        self._query_lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        # An item shorter than a passage cannot reach a cosine of 1, so lower its threshold.
        n_words = np.diff(words.offsets)[queries.text] - BLOCK_WORDS * queries.number
        thresholds = settings.min_cosine * np.sqrt(
            np.minimum(n_words / PASSAGE_WORDS, 1)
        )
        self._probes = (vectors.T / (thresholds * self._query_lengths**2)).astype(
            np.float32
        )

    def scan(self, batches: Batches) -> Batches:
        """Yield `LEAK_SCHEMA` batches with the best match for each leaked item in each text."""
        for batch in slice_batches(batches, weight=VECTOR_WEIGHT):
            words = split_alphanumeric_words(batch["text"])
            text_hashes = _split_hashes_by_text(words)
            best_matches = {}
            for row, item, block in self.candidates(words):
                if leak := self._check(
                    self._items[item], text_hashes[row], BLOCK_WORDS * block
                ):
                    best_matches[row, item] = max(
                        leak, best_matches.get((row, item), leak)
                    )
            if best_matches:
                (rows, items), (overlaps, has_answer) = zip(*best_matches), zip(
                    *best_matches.values()
                )
                item_ids = pa.array(
                    [self._items[item].item_id for item in items], pa.int64()
                )
                yield pa.record_batch(
                    {name: batch[name].take(list(rows)) for name in DOC_KEY}
                    | {
                        "item_id": item_ids,
                        "overlap": overlaps,
                        "has_answer": has_answer,
                    }
                )

    def candidates(self, words: HashedWords) -> set[tuple[int, int, int]]:
        """Return (text index, item index, estimated start block) for each similar passage pair.

        A passage that lies mostly outside the latent space has an arbitrary direction within it, so
        its norm in the cosine is clamped to at least that of the item's passage.
        """
        passages = PassageMatrix(words, self._vocabulary)
        vectors = passages.times(self._basis)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        n_queries = len(self._query_item)
        matches = set()
        batch_size = SCORES_PER_BATCH // n_queries + 1
        for offset in range(0, len(vectors), batch_size):
            scores = (vectors[offset : offset + batch_size] @ self._probes).ravel()
            hits = np.flatnonzero(scores >= 1)
            passage_idx, query_idx = np.divmod(hits + offset * n_queries, n_queries)
            is_similar = (
                scores[hits] * self._query_lengths[query_idx] >= norms[passage_idx]
            )
            passage_idx = passage_idx[is_similar]
            query_idx = query_idx[is_similar]
            start_blocks = passages.number[passage_idx] - self._query_number[query_idx]
            columns = (
                passages.text[passage_idx],
                self._query_item[query_idx],
                start_blocks,
            )
            matches.update(zip(*(column.tolist() for column in columns)))
        return matches

    def _check(
        self, item: BenchmarkItem, text: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if `text` leaks `item` near word `start`, otherwise None."""
        margin = PASSAGE_WORDS + len(item.words) // 4
        end = start + len(item.words) + len(item.answer) + margin
        region = text[max(start - margin, 0) : end]
        has_answer = item.answer.tobytes() in region.tobytes()
        settings = self._settings
        threshold = (
            settings.min_overlap_with_answer if has_answer else settings.min_overlap
        )
        if (
            item.weight_among(region) >= threshold
            and (overlap := item.overlap(region)) >= threshold
        ):
            return overlap, has_answer
        return None


def _split_hashes_by_text(words: HashedWords) -> list[np.ndarray]:
    return np.split(words.hashes, words.offsets[1:-1])
