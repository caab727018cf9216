"""Quality filtering: remove boilerplate lines repeated across a host's documents, and reject
documents with too little content left. Uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.llm.documents import (
    DOC_KEY,
    annotate_documents,
    key_columns,
    sanitised_text,
)
from blocktally.llm.text import (
    WORD_PATTERN,
    bind,
    index_range,
    split_lines,
    normalise_line,
    remove_lines,
    extract_words,
)
from blocktally.operators.joins import find_hot_keys_from_counts, lookup
from blocktally.workspace import materialise

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it occurs in more than `line_share` of its host's documents. That limit
    is clamped to between `always_allowed` and `never_allowed_above` documents.
    """

    line_share: float = 0.01
    always_allowed: int = 4
    never_allowed_above: int = 1000
    min_words: int = 50
    max_repeated_percent: int = 50
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row of `docs` with boilerplate lines removed from `text` and these columns added:

    - the `STATISTICS` of the original text (see `with_statistics`);
    - `base_failed`: the text has too few words, or too many of them are in repeated n-grams;
    - `n_lines_removed`, `n_words_removed`, and `depleted` if too large a fraction was removed;
    - `kept`: neither `base_failed` nor `depleted`.

    Line comparison ignores case, spacing and numeric values. Exact duplicates of a text count as
    one document per host, so duplication alone does not make a line boilerplate. Documents with a
    null host are grouped as one host. Null or empty text has no words and is rejected. See
    `documents` for the handling of duplicate rows, null ids, column name conflicts and empty tables.
    """
    host_name = F.col(host_col).cast("string")
    key_cols = key_columns(host_name)
    lines = materialise(_hash_lines(docs, key_cols, host_name))
    boilerplate = materialise(_find_boilerplate_lines(lines, limits))
    removals = (
        lookup(
            lines, boilerplate, "line", find_hot_keys_from_counts(boilerplate, "line")
        )
        .filter("count IS NOT NULL")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("number", "n_words")).alias("lines"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        n_words = F.col("n_words")
        removed_word_counts = F.coalesce(removal.lines.n_words, F.array())
        n_words_removed = F.aggregate(
            removed_word_counts, F.lit(0).cast("long"), lambda total, n: total + n
        )
        is_repetitive = (
            100 * F.col("n_repeat_words") > limits.max_repeated_percent * n_words
        )
        base_failed = (n_words < limits.min_words) | is_repetitive
        exceeds_removal_limit = (
            100 * n_words_removed > limits.max_removed_percent * n_words
        )
        return {
            "text": remove_lines(F.col("text").cast("string"), removal.lines.number),
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_removal_limit),
            "n_lines_removed": F.size(removed_word_counts).cast("long"),
            "n_words_removed": n_words_removed,
            "depleted": exceeds_removal_limit,
        }

    return annotate_documents(
        with_statistics(docs), removals, build_output_columns, key_cols
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics. All are 0 for null or empty text.

    - `n_words` and `word_chars`: number of words and their total length in code points;
    - `n_symbols`: characters matching `SYMBOL_PATTERN`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by trigrams that occur more than once.
    """
    text = sanitised_text()
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            bind(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    # The inline generator stops Spark from recomputing these columns for a downstream filter.
    return docs.drop(*STATISTICS).select(
        "*", F.inline(F.array(bind(extract_words(text), compute_statistics)))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams in O(n log n), by sorting to make duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(*(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.content.isin(
                F.get(ngrams, i - 1).content, F.get(ngrams, i + 1).content
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda total, n: total + n)

    ngrams = F.sort_array(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), hash_ngram)
    )
    return bind(bind(ngrams, find_duplicate_starts), count_covered_words)


def _hash_lines(docs: DataFrame, key_cols: list[Column], host: Column) -> DataFrame:
    """Return (DOC_KEY, host, number, line, n_words) for each non-blank line.

    `line` is a hash of the host and the normalised line content.
    """
    content = F.col("content")
    n_spaces = F.octet_length(content) - F.octet_length(F.replace(content, F.lit(" ")))
    normalised_lines = F.transform(
        split_lines(F.col("text")),
        lambda line: F.regexp_replace(normalise_line(line), "[0-9]+", "0"),
    )
    return (
        docs.select(
            *key_cols, F.xxhash64(host).alias("host"), sanitised_text().alias("text")
        )
        .select(
            *DOC_KEY, "host", F.posexplode(normalised_lines).alias("number", "content")
        )
        .filter(content != "")
        .withColumns({"line": F.xxhash64("host", content), "n_words": n_spaces + 1})
        .drop("content")
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return (line, occurrence count) for lines whose document frequency exceeds the host's limit.

    Repeated lines may be skewed towards one host, so the join to the host counts is salted.
    """
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("digest").alias("host_documents")
    )
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("digest").alias("documents"), F.count("*").alias("count"))
        .filter(F.col("documents") > limits.always_allowed)
    )
    host_threshold = limits.line_share * F.col("host_documents")
    return (
        lookup(materialise(repeated_lines), materialise(host_counts), "host")
        .filter(
            F.col("documents")
            > F.least(host_threshold, F.lit(limits.never_allowed_above))
        )
        .select("line", "count")
    )
