"""Test quality rules against a brute-force implementation and reference SQL."""

import re
from collections import Counter, defaultdict

from blocktally.llm import queries
from blocktally.llm.quality import STATISTICS, QualityThresholds, apply_quality_rules
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    assert_matches_sql,
    documents,
    make_edge_case_rows,
)

LIMITS = QualityThresholds(line_share=0.2, always_allowed=2, never_allowed_above=8)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def compute_text_stats(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def brute_force_filter_quality(rows):
    def normalise(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalise, (text or "").split("\n"))):
            texts_by_host[host].add(text)
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in rows:
        limit = min(max(0.2 * len(texts_by_host[host]), 2), 8)
        lines = [
            x
            for x in (text or "").split("\n")
            if len(texts_by_host_line[host, normalise(x)]) <= limit
        ]
        cleaned = text and "\n".join(lines)
        n_words, *_, n_repeated = stats = compute_text_stats(text)
        passed = n_words >= 50 and 2 * n_repeated <= n_words <= 2 * len(
            split_words(cleaned)
        )
        yield doc_id, cleaned, *stats, passed


def test_rules_match_brute_force(large_spark):
    text_gen = TextGenerator()
    notice = text_gen.sentence(60)
    duplicate_text = text_gen.text()
    pages = [
        *(
            (f"Page {n} of  9\n{text_gen.text()}\n\n HOME | about", "small")
            for n in range(3)
        ),
        *((f"{text_gen.text()}\nhome |\tabout", "other") for _ in range(2)),
        *(
            (f"{text_gen.text()}\nmenu {'ab'[n < 9] if n < 17 else n * 'c'}", "big")
            for n in range(60)
        ),
        *(
            (f"{text_gen.text()}\nmenu {'ab'[n < 5] if n < 9 else n * 'c'}", None)
            for n in range(18)
        ),
        *((f"{notice}\n{text_gen.sentence(n)}", "notices") for n in (59, 60, 61)),
        *[(duplicate_text, "copies")] * 12,
        *((text_gen.sentence(n), "short") for n in (49, 50)),
        ("buy $now$ <here> #1\n" * 30, "junk"),
    ]
    rows = [
        (doc_id, *page) for doc_id, page in enumerate(pages)
    ] + make_edge_case_rows()
    result = apply_quality_rules(documents(large_spark, rows), limits=LIMITS)
    expected = list(brute_force_filter_quality(rows))
    assert_rows(result.select("doc_id", "text", *STATISTICS, "kept"), expected)
    assert (
        sum(row[1] != cleaned[1] for row, cleaned in zip(rows, expected))
        == 3 + 9 + 5 + 3
    )
    assert [
        passed for (*_, passed), row in zip(expected, rows) if row[2] == "notices"
    ] == [0, 1, 1]


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).select("kept").collect() == []


def test_statistics_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, sample_dir), "text_statistics", sample_dir
    )
