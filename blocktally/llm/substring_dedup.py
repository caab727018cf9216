"""Passage deduplication by hashing text units: paragraphs, lines or parts of lines.

Short units can repeat by chance, so each unit is hashed with just enough neighbouring units to
reach `min_words`, once forwards and once backwards. Long units are hashed alone. The resulting spans
cover exactly the duplicate runs of whole units that meet the minimum length.
"""

from codecs import BOM_UTF32_BE
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.llm.batches import Batches, lengths_to_offsets, slice_batches, unpack
from blocktally.llm.documents import (
    DOC_KEY,
    annotate_documents,
    select_keyed_texts,
    find_later_occurrences,
)
from blocktally.llm.hashing import HashedWords, hash_sequences, split_words
from blocktally.llm.text import bind
from blocktally.workspace import materialise

Unit = Literal["paragraph", "line", "sentence", "phrase"]

# At most one phrase is missed at each end of a passage, so passages over 50 words are always found.
MIN_WORDS = 25
PHRASE_WORDS = 13
SENTENCE_ENDS = b".!?"
# Overlapping spans use several times as much memory as the input text.
_WORKING_WEIGHT = 4


def remove_repeated_passages(
    docs: DataFrame, unit: Unit = "phrase", min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of whole units, `min_words` or longer, returning every row of `docs`.

    A run is a duplicate if it occurs in an earlier document or earlier in the same one, ignoring
    case and spacing. Paragraphs end at blank lines. The finer units also detect passages embedded
    in a line: sentences end at a line break or one of `SENTENCE_ENDS`, and phrases further split
    sentences before the longest word in any window of `PHRASE_WORDS` words with no sentence start.

    Adds `n_chars_removed` and `removed_spans`, the zero-based, end-exclusive (start, end) code point
    offsets in the original text. Each span includes its trailing whitespace. Null text stays null.
    See `documents` for the handling of duplicate rows, null ids, column name conflicts and empty
    tables.
    """
    if unit not in get_args(Unit) or min_words < 1:
        raise ValueError(f"Choose a unit of {get_args(Unit)} and at least one word")
    hashed_spans = select_keyed_texts(docs).mapInArrow(
        partial(_hash_spans, unit=unit, min_words=min_words),
        "place long, digest long, content long, start int, end int",
    )
    removals = _merge_spans(
        find_later_occurrences(materialise(hashed_spans), "content", "start")
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        spans = F.coalesce(removal.spans, F.array())
        text = F.col("text").cast("string")
        return {
            "text": F.when(removal.isNull(), text).otherwise(
                _remove_spans(text, spans)
            ),
            "removed_spans": spans,
            "n_chars_removed": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda total, span: total + span.end - span.start,
            ),
        }

    return annotate_documents(docs, materialise(removals), build_output_columns)


def _hash_spans(batches: Batches, unit: Unit, min_words: int) -> Batches:
    for batch in slice_batches(batches, weight=_WORKING_WEIGHT):
        data, byte_offsets = unpack(batch["text"], np.uint8)
        words = split_words(batch["text"])
        lower_words = split_words(pc.utf8_lower(batch["text"]))
        is_unit_start = _mark_unit_starts(data, words, unit)
        if unit == "phrase":
            is_unit_start[
                _phrase_starts(
                    is_unit_start[:-1], lower_words.ends - lower_words.starts
                )
            ] = True
        boundaries = np.flatnonzero(is_unit_start)
        unit_hashes = hash_sequences(
            lower_words.hashes, boundaries[:-1], np.diff(boundaries)
        )
        row_idx, first, last = _find_shortest_spans(
            boundaries, words.offsets, min_words
        )

        word_starts = np.append(words.starts, len(data))
        start = word_starts[boundaries[first]]
        end = np.minimum(word_starts[boundaries[last]], byte_offsets[row_idx + 1])
        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in (byte_offsets[row_idx], start, end)
        )
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in DOC_KEY}
            | {
                "content": hash_sequences(unit_hashes, first, last - first).view(
                    np.int64
                ),
                "start": (start - text_start).astype(np.int32),
                "end": (end - text_start).astype(np.int32),
            }
        )


def _mark_unit_starts(data: np.ndarray, words: HashedWords, unit: Unit) -> np.ndarray:
    """Return a mask of the words that start a paragraph, line or sentence, plus an end sentinel."""
    next_words = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    newline_counts = np.bincount(next_words, minlength=len(words.starts) + 1)
    is_unit_start = newline_counts >= (2 if unit == "paragraph" else 1)
    if unit in ("sentence", "phrase"):
        is_unit_start[1:] |= np.isin(data[words.ends - 1], list(SENTENCE_ENDS))
    is_unit_start[words.offsets] = True
    return is_unit_start


def _phrase_starts(is_unit_start: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
    """Return the word indices at which to split sentences into phrases.

    Each split depends only on nearby words, so all copies of a passage are split the same way.
    """
    cumulative_starts = lengths_to_offsets(is_unit_start)
    unsplit_windows = np.flatnonzero(
        cumulative_starts[PHRASE_WORDS:] == cumulative_starts[:-PHRASE_WORDS]
    )
    return unsplit_windows + word_lengths[
        unsplit_windows[:, None] + np.arange(PHRASE_WORDS)
    ].argmax(axis=1)


def _find_shortest_spans(
    boundaries: np.ndarray, text_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the shortest spans of at least `min_words` that start or end at each unit boundary.

    Returns arrays of (text index, first boundary index, last boundary index).
    """
    indices = np.arange(len(boundaries))
    end_idx = np.searchsorted(boundaries, boundaries + min_words)
    start_idx = np.searchsorted(boundaries, boundaries - min_words, "right") - 1
    forward_mask = end_idx < len(boundaries)
    backward_mask = (start_idx >= 0) & (end_idx[start_idx] != indices)
    first = np.concatenate((indices[forward_mask], start_idx[backward_mask]))
    last = np.concatenate((end_idx[forward_mask], indices[backward_mask]))
    text_idx = np.searchsorted(text_offsets, boundaries[first], "right") - 1
    in_bounds = boundaries[last] <= text_offsets[text_idx + 1]
    return text_idx[in_bounds], first[in_bounds], last[in_bounds]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per document, returning (DOC_KEY, sorted spans)."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*DOC_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`, using fixed-width UTF-32 to slice by offset without scanning."""

    def concat_segments(encoded: Column) -> Column:
        def extract_segment(i: Column) -> Column:
            start = F.coalesce(4 * F.get(spans, i - 1).end, F.lit(0))
            end = F.coalesce(4 * F.get(spans, i).start, F.length(encoded))
            # Prepend a byte order mark so the decoder does not strip a leading U+FEFF as one.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE), F.substring(encoded, start + 1, end - start)
            )
            return F.decode(with_bom, "UTF-32")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_segment), ""
        )

    return bind(F.encode(text, "UTF-32"), concat_segments)
