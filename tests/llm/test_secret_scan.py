"""Test candidate extraction against a regex search and the random forest on held-out findings.

All credentials here are synthetic test data from a seeded random generator.
"""

import random
import re
from string import ascii_letters, digits

import pytest

from blocktally.llm.secret_scan import (
    CANDIDATE_PATTERN,
    DICTIONARY,
    find_candidates,
    find_secrets,
    train_forest,
)
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_numbered_rows, make_edge_case_rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "3f9a1c07be52d846" * 2
KEY = "q7ZpL2xV9mKd4RtB8nWc"


def labelled(spark, n_rows, seed):
    """Generate labelled findings; each secret type has a negative differing in one feature group."""
    rng = random.Random(seed)

    def make_finding():
        random_key = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
        hex_value = rng.randbytes(16).hex()
        identifier = "".join(rng.sample(DICTIONARY, 5))
        return rng.choice(
            [
                (hex_value, 'token = "', '"', "app.py", True),
                (hex_value, 'commit = "', '"', "app.py", False),
                (random_key, "api_key: ", None, rng.choice([".env", None]), True),
                (random_key, "api_key: ", None, "tests/keys.py", False),
                (identifier, "api_key: ", None, rng.choice([".env", None]), False),
                (str(rng.getrandbits(70)), "order ", " shipped", None, False),
            ]
        )

    invalid_rows = [(None, None, None, None, False), ("unlabelled", "", "", "", None)]
    return spark.createDataFrame(
        [make_finding() for _ in range(n_rows)] + invalid_rows, FINDINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(labelled(spark, 900, seed=0), max_examples=600)


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    scored = (
        forest.score(labelled(spark, 400, seed=1))
        .filter("is_secret IS NOT NULL")
        .collect()
    )
    assert (
        sum((row.score >= 0.5) == row.is_secret for row in scored) / len(scored) > 0.98
    )


def test_candidates_match_python_regex_search(spark):
    texts = [
        f'é😀 password="hunter2!x"\nlong_name_of_the_secret = {KEY}== next\n{HEX}',
        f"{KEY} " * 2000,
    ]
    rows = (
        make_numbered_rows(texts)
        + make_edge_case_rows()
        + make_numbered_rows(texts[:1])
    )
    expected = {
        (doc_id, path, match.start(), match[0])
        for doc_id, text, path in rows
        for match in re.finditer(
            CANDIDATE_PATTERN.replace("(?<=[=:] ?.)", "(?<==.)"), text or "", re.ASCII
        )
    }
    candidates_df = find_candidates(documents(spark, rows))
    assert_rows(
        candidates_df.select("doc_id", "path", "start", "value"), list(expected)
    )
    context_df = candidates_df.filter(candidates_df.value == f"{KEY}==").select(
        "before", "after"
    )
    assert_rows(context_df, [("long_name_of_the_secret = ", " next")])


def test_scan_finds_secrets_without_false_positives_or_python_udfs(spark, forest):
    text = f'commit = "{HEX}"\ntoken = "{HEX}"\norder 12345678901234567890 shipped'
    rows = [
        (0, text, "app.py"),
        (1, f"api_key: {KEY}", None),
        (2, f"api_key: {KEY}", "tests/a"),
    ]
    secrets_df = find_secrets(documents(spark, rows + make_edge_case_rows()), forest)
    assert_rows(
        secrets_df.drop("score"),
        [(0, text.rindex(HEX), 32, "3f9a"), (1, 9, 20, "q7Zp")],
    )
    assert "Python" not in secrets_df._jdf.queryExecution().executedPlan().toString()
    assert find_secrets(documents(spark, []), forest).collect() == []


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="Training needs"):
        train_forest(labelled(spark, 0, seed=0))
