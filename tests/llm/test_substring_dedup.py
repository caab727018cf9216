"""Test substring deduplication against a brute-force comparison of text unit sequences."""

import re
from functools import cache
from itertools import pairwise

import pytest

from blocktally.llm.substring_dedup import PHRASE_WORDS, remove_repeated_passages
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    collect_ordered_docs,
    make_numbered_rows,
    make_edge_case_rows,
)


def split_units(text, unit):
    """Split text into units and return (start offset, normalised words) for each."""
    words, unit_starts = list(re.finditer(r"[^ \t-\r]+", text)), {0}
    for i, (prev_word, word) in enumerate(pairwise(words), 1):
        ends_sentence = unit in ("sentence", "phrase") and prev_word[0][-1] in ".!?"
        if ends_sentence or text.count("\n", prev_word.end(), word.start()) > (
            unit == "paragraph"
        ):
            unit_starts.add(i)
    normalised = tuple(word[0].lower().encode() for word in words)
    if unit == "phrase":
        windows = (
            range(end - PHRASE_WORDS, end)
            for end in range(PHRASE_WORDS, len(words) + 1)
        )
        unit_starts |= {
            max(x, key=lambda i: len(normalised[i]))
            for x in windows
            if unit_starts.isdisjoint(x)
        }
    return [
        (words[a].start(), normalised[a:b])
        for a, b in pairwise(sorted({*unit_starts, len(words)}))
    ]


def brute_force_dedup_substrings(rows, unit, min_words):
    seen = set()

    @cache
    def deduplicate_doc(doc_id, text):
        units = split_units(text or "", unit)
        removed_offsets = set()
        ends = [start for start, _ in units[1:]] + [len(text or "")]
        for first, (start, _) in enumerate(units):
            for last in range(first, min(first + 2 * min_words, len(units))):
                passage = tuple(words for _, words in units[first : last + 1])
                if passage in seen and sum(map(len, passage)) >= min_words:
                    removed_offsets.update(range(start, ends[last]))
                seen.add(passage)
        deduped_text = "".join(
            char
            for offset, char in enumerate(text or "")
            if offset not in removed_offsets
        )
        span_starts = sorted(
            offset for offset in removed_offsets if offset - 1 not in removed_offsets
        )
        return doc_id, text and deduped_text, span_starts, len(removed_offsets)

    return [deduplicate_doc(*row) for row in rows]


@pytest.mark.parametrize("unit", ["phrase", "sentence", "line", "paragraph"])
def test_removed_spans_match_brute_force(large_spark, small_batches, unit):
    generator = TextGenerator()
    pool = [generator.sentence(n) for n in (1, 2, 3, 5, 9, 30)] + [
        "\ufeffÉa 😀!",
        "\ufffeéA  😀!",
    ]
    pool = [
        sentence + separator for sentence in pool for separator in (" ", "\n", "\n \n")
    ]
    texts = ["".join(generator.draw.choices(pool, k=n % 9)) for n in range(150)]
    texts += [
        f"{EDGE_CASE_TEXTS[6]} {n}.\n\n{pool[4]}\n\n{n} {EDGE_CASE_TEXTS[6]}"
        for n in range(3)
    ]
    docs = documents(large_spark, make_numbered_rows(texts) + make_edge_case_rows())
    result = remove_repeated_passages(docs, unit, min_words=7)
    expected = brute_force_dedup_substrings(
        collect_ordered_docs(docs), unit, min_words=7
    )
    assert_rows(
        result.select("doc_id", "text", "removed_spans.start", "n_chars_removed"),
        expected,
    )
    assert sum(bool(span_starts) for _, _, span_starts, _ in expected) > 30


def test_removes_duplicate_passage_inside_sentence_but_keeps_short_duplicates(spark):
    generator = TextGenerator()
    opening = generator.sentence()
    body = " ".join(generator.lines(5))
    footer = generator.sentence(12)
    texts = [
        f"{generator.text()} {n} {opening} {body} {n} {generator.text()}\n{footer}"
        for n in range(3)
    ]
    result = (
        remove_repeated_passages(documents(spark, make_numbered_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    deduped_texts = [text.replace(f"{body} ", "") for text in texts]
    assert [row.text for row in result] == [texts[0], *deduped_texts[1:]]
    assert [texts[2][start:end] for start, end in result[2].removed_spans] == [
        f"{body} "
    ]


def test_detects_all_duplicate_passages_over_fifty_words_without_punctuation(spark):
    generator = TextGenerator()
    passages = generator.lines(200, n_words=51) * 2
    texts = [
        f"{generator.sentence(20)} {x} {generator.sentence(20)}".replace(".", "")
        for x in passages
    ]
    result = remove_repeated_passages(documents(spark, make_numbered_rows(texts)))
    assert_rows(
        result.filter("n_chars_removed > 0").select("doc_id"),
        list(zip(range(200, 400))),
    )


def test_empty_table(spark):
    assert (
        remove_repeated_passages(documents(spark, [])).select("removed_spans").collect()
        == []
    )
