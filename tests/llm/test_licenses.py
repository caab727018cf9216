"""Test exact licence matches against brute force and SQL, and fuzzy matches against known spans."""

import re

import pytest

from blocktally.llm import queries
from blocktally.llm.license_templates import KEY_PHRASES, NOTICES
from blocktally.llm.licenses import scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    assert_matches_sql,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_phrases_match_brute_force(large_spark):
    rng = TextGenerator().draw
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General\nPublic",
        "license.",
        "All rights",
        "reserved",
        "ccé",
    ]
    rows = make_numbered_rows(
        [" ".join(rng.choices(fragments, k=n % 25)) for n in range(100)]
    )
    rows += make_edge_case_rows() + rows[20:22] + [(None, "cc by " * 3000, None)]
    templates = [*KEY_PHRASES, ("one", "Reserved"), ("overlapping", "cc by cc by")]
    phrases = [split_words(template_text) for _, template_text in templates]
    expected = []
    for doc_id, text, _ in rows:
        words = split_words(text)
        matches = [
            (start, n)
            for start in range(len(words))
            for n, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]
        expected.append(
            (
                doc_id,
                len(words),
                [start for start, _ in matches],
                [n for _, n in matches],
            )
        )
    result = scan_licenses(documents(large_spark, rows), templates)
    columns = "doc_id", "n_words", "licenses.first_word", "licenses.template"
    assert_rows(result.select(*columns), expected)


def test_matches_edited_notices_across_diagonals_and_ignores_fragments(spark):
    notice = split_words(dict(NOTICES)["mit"])
    n = len(notice)
    texts = [
        ["intro", *notice, "outro"],
        [
            *notice[:10],
            "two",
            "more",
            *notice[10:25],
            *notice[26:40],
            "other",
            *notice[41:],
        ],
        [*notice, *notice],
        notice[: n // 2],
        [*notice[n // 2 :], *notice[: n // 2]],
        split_words("GNU General Public License, version 2"),
    ]
    result = scan_licenses(
        documents(spark, make_numbered_rows(list(map(" ".join, texts))))
    ).orderBy("doc_id")
    spans = [
        [(x.label, *x[:2], x.similarity) for x in row.licenses]
        for row in result.collect()
    ]
    assert spans == [
        [("mit", 1, n, 1)],
        [("mit", 0, n, (n - 2) / (n + 1))],
        [("mit", 0, n - 1, 1), ("mit", n, 2 * n - 1, 1)],
        [],
        [],
        [("gpl-2.0", 0, 5, 1), ("gpl", 1, 3, 1)],
    ]


def test_adjacent_fragments_do_not_affect_notice_span_or_similarity(spark):
    notice = split_words(dict(NOTICES)["bsd"])
    fragments = [notice[:3], notice[1:4], notice[:4] * 50]
    texts = [" ".join([*fragment, *notice, *notice[-3:]]) for fragment in fragments]
    result = scan_licenses(documents(spark, make_numbered_rows(texts))).orderBy(
        "doc_id"
    )
    spans = [
        [(x.label, *x[:2], x.similarity) for x in row.licenses]
        for row in result.collect()
    ]
    assert spans == [[("bsd", len(x), len(x) + len(notice) - 1, 1)] for x in fragments]


def test_empty_table_and_empty_template(spark):
    assert scan_licenses(documents(spark, [])).select("licenses").collect() == []
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(documents(spark, []), [("none", "...")])


def test_key_phrases_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.license_labels(spark, sample_dir), "license_key_phrases", sample_dir
    )
