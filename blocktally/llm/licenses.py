"""Detect licence text in documents by diagonal voting.

Each document's word k-grams are joined against those of the templates. A hit at `position` in the
document and `offset` in the template votes for the diagonal `position - offset`. An exact match
puts all its votes on one diagonal; insertions and deletions shift later votes to a nearby one.
Uses only DataFrame functions, and never shuffles the texts themselves.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.llm.documents import (
    DOC_KEY,
    annotate_documents,
    select_keyed_texts,
    sanitised_text,
)
from blocktally.llm.license_templates import TEMPLATES
from blocktally.llm.text import bind, lower_ascii, extract_words

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_WORDS = 3
MIN_SIMILARITY = 0.8
# Shorter templates must match exactly because every word matters, such as a version number.
MIN_FUZZY_MATCH_WORDS = 10
MAX_DRIFT = 10
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Annotate every row of `docs` with `n_words` and `licenses`, the spans that match a template.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    span has a zero-based `first_word` and `last_word`, the `template` index and `label`, and a
    `similarity`: the number of template words matched in order, divided by the length of the span
    or template, whichever is longer. Templates under `MIN_FUZZY_MATCH_WORDS` words must match
    exactly.

    `templates` are (label, text) pairs. They are broadcast, so their total length may not exceed
    `MAX_TEMPLATE_WORDS`. A null or empty text has no words and no spans. See the `documents` module
    for the handling of duplicate rows, null ids, column name conflicts and empty tables.
    """
    lengths = [len(re.findall(LICENSE_WORD_PATTERN, text)) for _, text in templates]
    if not lengths or not all(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    sizes = sorted({min(length, NGRAM_WORDS) for length in lengths})
    template_ngrams = _hash_template_ngrams(docs.sparkSession, templates, sizes)
    votes = _hash_ngrams(select_keyed_texts(docs), sizes).join(
        F.broadcast(template_ngrams), ["gram", "k"]
    )
    words_match = " AND ".join(
        f"(k <= {i} OR word{i} = wanted{i})" for i in range(sizes[-1])
    )
    spans = _verify_bands(_merge_diagonals(votes.filter(words_match)), min_similarity)
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    n_words = F.regexp_count(sanitised_text(), F.lit(LICENSE_WORD_PATTERN)).cast("long")
    return annotate_documents(
        docs.withColumn("n_words", n_words),
        spans_by_doc,
        lambda matches: {"licenses": F.coalesce(matches.spans, F.array())},
    )


def _hash_ngrams(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode `text` into one row per `position` and `k` in `sizes`, with k-gram hash `gram`."""
    word_columns = [f"word{i}" for i in range(sizes[-1])]

    def build_sliding_windows(words: Column) -> Column:
        shifted = (
            F.slice(words, i + 1, F.size(words)).alias(name)
            for i, name in enumerate(word_columns)
        )
        return F.arrays_zip(*shifted)

    words = extract_words(lower_ascii(F.col("text")), LICENSE_WORD_PATTERN)
    hash_exprs = ", ".join(
        f"{k}, xxhash64({', '.join(word_columns[:k])})" for k in sizes
    )
    return (
        texts.select(
            "*",
            F.posexplode(bind(words, build_sliding_windows)).alias(
                "position", "window"
            ),
        )
        .select("*", "window.*")
        .selectExpr("*", f"stack({len(sizes)}, {hash_exprs}) AS (k, gram)")
        .drop("text", "window")
    )


def _hash_template_ngrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]], sizes: list[int]
) -> DataFrame:
    """Build the template n-gram index: (gram, k, offset, template, label, length, wanted0...).

    A template shorter than `NGRAM_WORDS` words produces a single n-gram.
    """
    pairs = F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(pairs).alias("template", "pair"))
        .selectExpr("template", "pair[0] AS label", "pair[1] AS text")
        .withColumn("length", F.regexp_count("text", F.lit(LICENSE_WORD_PATTERN)))
        .transform(_hash_ngrams, sizes)
        .filter(f"k = least(length, {NGRAM_WORDS}) AND position + k <= length")
        .withColumnRenamed("position", "offset")
        .withColumnsRenamed({f"word{i}": f"wanted{i}" for i in range(sizes[-1])})
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into one row per band, with `votes` sorted by document position.

    A band's `anchor` is the first vote on the diagonal with the most votes.
    """
    group_keys = [*DOC_KEY, "template", "label", "length", "k"]
    diagonal_window = Window.partitionBy(*DOC_KEY, "template").orderBy("diagonal")
    max_drift = F.expr(
        f"if(length < {MIN_FUZZY_MATCH_WORDS}, 0, least(length div 5, {MAX_DRIFT}))"
    )
    is_same_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= max_drift
    )
    diagonal_score = F.struct(F.size("votes"), -F.col("diagonal"))
    return (
        votes.select(*group_keys, "position", "offset")
        .distinct()
        .repartition(*DOC_KEY)
        .groupBy(*group_keys, F.expr("position - offset AS diagonal"))
        .agg(F.collect_list(F.struct("position", "offset")).alias("votes"))
        .withColumn("opens", F.when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.max_by(F.array_min("votes"), diagonal_score).alias("anchor"),
            F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
        )
    )


def _verify_bands(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Return (DOC_KEY, span) for the bands that meet their template's similarity threshold.

    Matches are extended outwards from the anchor, so a nearby fragment cannot skew the alignment.
    """
    k, first, last = map(F.col, ("k", "first", "last"))

    def extend_match(votes: Column, direction: int) -> Column:
        """Return the furthest vote reached, with the `n_words` matched beyond the anchor."""

        def advance(acc: Column, vote: Column) -> Column:
            deltas = (
                direction * (vote[axis] - acc[axis]) for axis in ("position", "offset")
            )
            n_new_words = F.least(k, *deltas)
            extended = vote.withField("n_words", acc.n_words + n_new_words)
            return F.when(n_new_words > 0, extended).otherwise(acc)

        return F.aggregate(
            votes, F.col("anchor").withField("n_words", F.lit(0)), advance
        )

    max_length = F.greatest("length", last.position + k - first.position)
    span = F.struct(
        first.position.cast("long").alias("first_word"),
        (last.position + k - 1).cast("long").alias("last_word"),
        "template",
        "label",
        ((first.n_words + k + last.n_words) / max_length).alias("similarity"),
    )
    endpoints = {
        "first": extend_match(F.reverse("votes"), -1),
        "last": extend_match(F.col("votes"), 1),
    }
    threshold = F.when(F.col("length") < MIN_FUZZY_MATCH_WORDS, 1.0).otherwise(
        min_similarity
    )
    spans = bands.withColumns(endpoints).select(
        *DOC_KEY, span.alias("span"), threshold.alias("needed")
    )
    return spans.filter("span.similarity >= needed").drop("needed")
