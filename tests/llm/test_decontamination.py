"""Test the latent basis against a dense SVD, and retrieval against a brute-force search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from blocktally.llm import decontamination
from blocktally.llm.decontamination import LeakSettings, mark_contamination
from blocktally.llm.documents import select_keyed_texts
from blocktally.llm.latent import fit_basis, compute_idf, inverse_document_frequencies
from blocktally.llm.passages import (
    N_TERMS,
    PassageMatrix,
    Vocabulary,
    split_alphanumeric_words,
    hashes_to_terms,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
)
from tests.tables import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def compute_lcs_ratio(item_words, doc_words):
    """Return the longest common subsequence length as a fraction of `len(item_words)`."""
    position_masks = {}
    row = (1 << len(item_words)) - 1
    for i, word in enumerate(item_words):
        position_masks[word] = position_masks.get(word, 0) | 1 << i
    for word in doc_words:
        matched = row & position_masks.get(word, 0)
        row = ((row + matched) | (row - matched)) % (1 << len(item_words))
    return 1 - row.bit_count() / len(item_words)


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(block_chars=40_000)])
def test_recall_and_precision_against_brute_force(spark, small_batches, settings):
    text_gen = TextGenerator()
    items = [text_gen.sentence(text_gen.draw.randint(12, 70)) for _ in range(300)]
    leaked_items = [x.upper() for x in items[:60]] + [
        text_gen.reworded(x, 0.25) for x in items[60:160]
    ]
    texts = [
        f"{text_gen.sentence(n % 40)} {x} {text_gen.sentence(20)}"
        for n, x in enumerate(leaked_items)
    ]
    texts += [text_gen.text() for _ in range(100)]
    texts += [" ".join(reversed(item.split())) for item in items[160:180]]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))).drop("answer")
    marked = mark_contamination(
        documents(spark, make_numbered_rows(texts)), benchmark, settings
    ).collect()
    actual = {(row.doc_id, leak.item_id) for row in marked for leak in row.leaks}

    items, texts = (
        [re.findall(r"\w+", x.lower()) for x in dataset] for dataset in (items, texts)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if compute_lcs_ratio(item, text) >= 0.75
    }
    assert len(expected) > 120 and len(actual & expected) / len(expected) >= 0.97
    assert {(n, n) for n in range(60)} <= actual <= {(n, n) for n in range(160)}


def test_loose_paraphrase_requires_answer_and_edge_cases_are_not_flagged(large_spark):
    text_gen = TextGenerator()
    question = [f"term{n}" for n in range(20)]
    paraphrase = " ".join(
        word if n % 5 < 3 else "other" for n, word in enumerate(question)
    )
    verbatim = "“" + "—".join(question) + "”"
    rows = make_numbered_rows(
        [f"{paraphrase}? It is Forty-Two.", f"{paraphrase}? Nobody knows.", verbatim]
    )
    rows += [
        (3, f"{text_gen.text(2000)} {verbatim}", None),
        rows[2],
        *make_edge_case_rows(),
    ]
    item = (7, " ".join(question), "forty two")
    benchmark = make_df(
        large_spark, BENCHMARK_SCHEMA, [item, item, (8, None), (9, "the"), (None, "")]
    )
    marked = mark_contamination(documents(large_spark, rows), benchmark)
    expected = [(x, x in (0, 2, 3), [7] if x in (0, 2, 3) else []) for x, _, _ in rows]
    assert_rows(marked.select("doc_id", "contaminated", "leaks.item_id"), expected)


def test_randomised_svd_approximates_exact_svd(spark):
    text_gen = TextGenerator()
    texts = [text_gen.text() for _ in range(80)]
    items = text_gen.lines(30, 25)
    docs = select_keyed_texts(documents(spark, make_numbered_rows(texts)))
    words = [split_alphanumeric_words(pa.array(dataset)) for dataset in (texts, items)]
    idf = inverse_document_frequencies(docs, len(texts))
    vocabulary = Vocabulary(idf, np.unique(hashes_to_terms(words[1].hashes)))
    matrices = [PassageMatrix(dataset, vocabulary) for dataset in words]
    identity = np.eye(len(vocabulary.terms))
    dense = np.vstack(
        [matrix.times(identity) / np.sqrt(len(matrix.text)) for matrix in matrices]
    )
    basis = fit_basis(docs, matrices[1], vocabulary, rank=12)
    assert basis.T @ basis == pytest.approx(np.eye(12), abs=1e-5)
    optimal_norm = np.linalg.norm(np.linalg.svd(dense, compute_uv=False)[:12])
    assert np.linalg.norm(dense @ basis) > 0.97 * optimal_norm


def test_basis_is_fitted_on_all_documents_in_large_corpus(spark, monkeypatch):
    fitted_counts = []

    def fit_basis_spy(texts, *args):
        fitted_counts.append(texts.count())
        return fit_basis(texts, *args)

    monkeypatch.setattr(decontamination, "fit_basis", fit_basis_spy)
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)) || ' ', 1500) text"
    )
    marked = mark_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, TextGenerator().sentence(20))])
    )
    assert fitted_counts == [400]
    assert marked.filter("NOT contaminated").count() == 400


@pytest.mark.parametrize(
    "texts", [[""], ["x1 x2"], [*TextGenerator().lines(40, 50), "", "x1"]]
)
def test_transposed_product_matches_dense_product(texts):
    terms = np.unique(
        hashes_to_terms(
            split_alphanumeric_words(pa.array(TextGenerator().lines(20, 50))).hashes
        )
    )
    vocabulary = Vocabulary(compute_idf(np.arange(N_TERMS) % 50, 50), terms)
    matrix = PassageMatrix(split_alphanumeric_words(pa.array(texts)), vocabulary)
    factor = np.random.default_rng(0).standard_normal((len(matrix.text), 3))
    expected = matrix.times(np.eye(len(terms))).T @ factor
    assert matrix.transposed_times(factor) == pytest.approx(expected, abs=1e-5)


def test_empty_tables(spark):
    rows = [(1, TextGenerator().sentence(20))]
    assert (
        mark_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, rows)
        ).collect()
        == []
    )
    marked = mark_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows(marked.select("contaminated", "leaks"), [(False, [])])
