"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktally.llm import queries
from blocktally.llm.jaccard import (
    PartEnum,
    near_duplicate_groups,
    similar_pairs,
    verify,
)
from blocktally.llm.jaccard.shingles import ShingleSets
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TextGenerator,
    assert_matches_sql,
    documents,
    collect_ordered_docs,
    make_numbered_rows,
    make_edge_case_rows,
)


def corpus():
    """Build a loose cluster, a chain, threshold pairs, shared passages, duplicates and tiny texts."""
    prose = TextGenerator()
    base = prose.sentence(120)
    passage = prose.sentence(80)
    chain_words = prose.sentence(400).split()
    texts = [prose.reworded(base, 0.025) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    for n_words in (7, 16, 28, 52, 100):
        words = [f"w{n_words}x{i}" for i in range(2 * n_words)]
        threshold_length = (n_words - 4) * 4 // 3 + 4
        texts += [" ".join(words[1 : n + 1]) for n in (n_words, threshold_length)]
        texts += [" ".join(words[::-1][:n]) for n in (n_words, threshold_length + 1)]
    texts += [f"{passage} {prose.sentence(n)}" for n in range(5, 40)]
    texts += [texts[0], texts[0].replace(" ", "\n"), "Two Words", "words two", "É", "é"]
    prose.draw.shuffle(texts)
    return [*make_numbered_rows(texts), *make_edge_case_rows(), (None, base, None)]


def get_shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_edges(rows, scheme):
    """Yield (i, j, similarity) for row indices i < j that meet the similarity threshold."""
    sets = [get_shingles(text, scheme.shingle_words) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= scheme.percent * (len(a) + len(b) - overlap):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def brute_force_components(rows):
    """Compute connected components and return (doc_id, n_shingles, component_id) for each row."""
    roots = list(range(len(rows)))
    for i, j, _ in brute_force_edges(rows, PartEnum()):
        min_root, max_root = sorted((roots[i], roots[j]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(get_shingles(text, 5)), rows[root][0])
        for (doc_id, text), root in zip(rows, roots)
    ]


def form_letters(prose):
    """Generate texts with a shared body and varied suffixes. Those with long suffixes match none."""
    body = prose.sentence(184)
    return [f"{body} {prose.sentence(25 + n % 30)}" for n in range(720)]


def form_letters_with_a_poor_pivot(prose):
    """Append two outliers. The first has no unique shingles, yet matches no form letter."""
    letters = form_letters(prose)
    outlier = f"{letters[0]} {prose.sentence(20)}"
    return [*letters, outlier, f"{outlier} again"]


def make_near_duplicates(prose):
    original = prose.sentence(200)
    return [original, *(prose.reworded(original, 0.025) for _ in range(240))]


def test_groups_match_brute_force(large_spark, small_batches):
    docs = documents(large_spark, corpus())
    assert_rows(
        near_duplicate_groups(docs), brute_force_components(collect_ordered_docs(docs))
    )


def test_near_duplicates_of_one_document_match_brute_force(spark, small_batches):
    docs = documents(spark, make_numbered_rows(make_near_duplicates(TextGenerator())))
    assert_rows(
        near_duplicate_groups(docs), brute_force_components(collect_ordered_docs(docs))
    )


@pytest.mark.parametrize("family", [form_letters, form_letters_with_a_poor_pivot])
def test_large_cluster_avoids_all_pairs_comparison(spark, small_batches, family):
    texts = family(TextGenerator())
    docs = documents(spark, make_numbered_rows(texts))
    with patch.object(verify, "_tiles", wraps=verify._tiles) as tiles_spy:
        assert_rows(
            near_duplicate_groups(docs),
            brute_force_components(collect_ordered_docs(docs)),
        )
    assert verify._tiles(*tiles_spy.call_args.args).count() < 3 * len(texts)


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(40, 3, parts=4, tolerated=2, spare=1)]
)
def test_pairs_match_brute_force(spark, small_batches, scheme):
    docs = documents(spark, corpus())
    rows = list(dict.fromkeys(collect_ordered_docs(docs)))
    edges = list(brute_force_edges(rows, scheme))
    duplicates = {j for _, j, similarity in edges if similarity == 1}
    expected = [
        (rows[j][0], rows[i][0], similarity)
        for i, j, similarity in edges
        if i not in duplicates and (j not in duplicates or similarity == 1)
    ]
    assert len(expected) > 300 and 0.75 in {similarity for *_, similarity in expected}
    assert_rows(similar_pairs(docs, scheme), expected)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 300), st.floats(0, 1), st.sampled_from([(2, 0), (3, 1), (5, 2)]))
def test_sets_at_similarity_threshold_share_a_signature(
    n_shared, left_fraction, scheme_params
):
    n_differences = n_shared // 3
    rng = np.random.default_rng(n_shared)
    hashes = rng.integers(2**64, size=n_shared + n_differences, dtype=np.uint64)
    n_left = round(left_fraction * n_differences)
    a = hashes[: n_left + n_shared]
    b = hashes[n_left:]
    sets = ShingleSets(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]))
    result = PartEnum(
        parts=scheme_params[0], tolerated=scheme_params[1], spare=1
    ).signatures(sets)
    assert len(
        np.intersect1d(*(result["signature"][result["row"] == row] for row in range(2)))
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_groups_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), "near_duplicates", sample_dir
    )
