"""Test winnowing-based line deduplication against a brute-force search for repeated runs."""

import re
from functools import cache

import pytest

from blocktally.llm.line_dedup import compute_fingerprints, remove_repeated_runs
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    collect_ordered_docs,
    make_numbered_rows,
    make_edge_case_rows,
)


def brute_force_dedup_lines(rows, run_lines):
    seen = set()

    @cache
    def dedup_lines(doc_id, text):
        lines = (text or "").split("\n")
        normalised_lines = [
            " ".join(re.findall(r"[^ \t-\r]+", line)).lower() for line in lines
        ]
        line_numbers = [number for number, line in enumerate(normalised_lines) if line]
        removed = set()
        for run in zip(*(line_numbers[shift:] for shift in range(run_lines))):
            content = tuple(normalised_lines[number] for number in run)
            if content in seen:
                removed.update(range(run[0], run[-1] + 1))
            seen.add(content)
        remaining_lines = [
            line for number, line in enumerate(lines) if number not in removed
        ]
        return doc_id, text and "\n".join(remaining_lines), sorted(removed)

    return [dedup_lines(*row) for row in rows]


@pytest.mark.parametrize("run_lines", [1, 3, 5])
def test_runs_match_brute_force(large_spark, run_lines):
    text_gen = TextGenerator()
    # With so few distinct lines, the first document with a fingerprint rarely shares the whole run.
    pool = ["", "Menu", " MENU ", *text_gen.lines(4)]
    texts = [
        "\n".join(text_gen.draw.choices(pool, k=text_gen.draw.randint(1, 14)))
        for _ in range(80)
    ]
    article = text_gen.text(12)
    texts += [
        article,
        f"{text_gen.text(2)}\n{article.upper()}\n{text_gen.text(2)}",
        "same\n" * 9,
    ]
    docs = documents(
        large_spark,
        [*make_numbered_rows(texts), *make_edge_case_rows(), (None, article, None)],
    )
    result = remove_repeated_runs(docs, run_lines).select(
        "doc_id", "text", "removed_lines"
    )
    expected = brute_force_dedup_lines(collect_ordered_docs(docs), run_lines)
    assert_rows(result, expected)
    assert [removed for _, _, removed in expected[80:82]] == [[], list(range(2, 14))]


def test_winnowing_selects_about_half_of_the_lines(spark):
    assert (
        450
        < compute_fingerprints(
            documents(spark, make_numbered_rows([TextGenerator().text(1000)]))
        ).count()
        < 550
    )


def test_empty_table(spark):
    assert (
        remove_repeated_runs(documents(spark, [])).select("n_lines_removed").collect()
        == []
    )
