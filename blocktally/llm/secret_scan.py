"""Secret detection: a high-recall regex finds candidates and a random forest drops false positives.

The forest is trained with Spark ML on labelled findings and then compiled to a SQL expression, so
the scan itself uses only built-in DataFrame functions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.llm.documents import sanitised_text
from blocktally.llm.text import bind
from blocktally.operators.fence import fence
from blocktally.workspace import materialise

# Matches any long contiguous token, or any quoted value on the right-hand side of an assignment.
CANDIDATE_PATTERN = (
    r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])|(?<![\w+/-])[\w+/-]{16,}+={0,2}"""
)
CONTEXT_CHARS = 40
MAX_EXAMPLES = 20_000
MIN_SCORE = 0.5

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account admin api app auth base build cache change check class client code config connect
    content context create data default delete demo dev dummy element enter env error event example
    factory fake file format function get handler here host http index info insert internal ion item
    key list load local log main manager message method model name new node none null number object
    page pass password path place placeholder private process project public read redacted replace
    request resource response result sample secret server service session set source string system
    test text the this time todo token type update user util value version view with word xxx your
""".split()
# Context keywords that indicate a credential or a benign value, respectively.
SECRET_CONTEXT_PATTERN = (
    "token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
)
BENIGN_CONTEXT_PATTERN = (
    r"commit|sha\d|md5|checksum|digest|etag|uuid|revision|trace|example|sample|dummy"
)
# Paths likely to contain real credentials or false positives, respectively.
CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|credential|secret|deploy|\.ya?ml|\.ini|\.properties"
)
SAMPLE_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?/|readme|\.lock"


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest: one SQL expression per tree, and the dictionary its features use."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `score`, the fraction of trees classifying (value, before, after, path) as a secret."""
        findings = findings.drop("score")
        features = _feature_columns(self.dictionary)
        votes = F.expr(" + ".join(self.trees))
        return findings.select(
            F.struct("*").alias("finding"),
            *(value.alias(name) for name, value in features.items()),
        ).select("finding.*", (votes / len(self.trees)).alias("score"))


def train_forest(
    labelled_findings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 25,
    max_depth: int = 8,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Fit a forest to findings with `value`, `before`, `after`, `path` and a boolean `is_secret`.

    Unlabelled rows are ignored, and other nulls are treated as empty strings. Larger inputs are
    downsampled by hash to `max_examples` rows. Both classes must be present.
    """
    features = _feature_columns(dictionary)
    examples = (
        labelled_findings.select("value", "before", "after", "path", "is_secret")
        .filter("is_secret IS NOT NULL")
        .orderBy(F.xxhash64("value", "before", "after", "path", "is_secret"))
        .limit(max_examples)
        .select(
            F.col("is_secret").cast("double").alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    examples = materialise(examples)
    if examples.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError(
            "Training needs findings that are secrets and findings that are not"
        )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0).fit(
        vectors
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        tuple(_tree_as_sql(dump, list(features)) for dump in tree_dumps),
        tuple(dictionary),
    )


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return (doc_id, start, length, preview, score) for each candidate classified as a secret.

    `preview` holds only the first four characters. See `find_candidates` for edge case handling.
    """
    return (
        forest.score(find_candidates(docs, path_col))
        .transform(fence)
        .filter(F.col("score") >= min_score)
        .selectExpr(
            "doc_id",
            "start",
            "length(value) AS length",
            "left(value, 4) AS preview",
            "score",
        )
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return (doc_id, path, start, value, before, after) for every potential credential.

    Label these findings to build a training set. `start` is a zero-based code point offset, and
    `before` and `after` are the surrounding context on the same line. Null or empty text has no
    candidates, and null ids and paths are passed through. Rows are deduplicated on id, text and
    path. No other columns are read, and an empty table gives an empty result.
    """
    text = F.col("text")

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            # A long identifier before a secret is itself a candidate, but is also needed as context.
            before = F.concat_ws("", F.get(values, i - 1), gaps[i])
            before = F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)
            after = F.substring(gaps[i + 1], 1, CONTEXT_CHARS)
            return F.struct(
                i.alias("number"),
                (F.length(gaps[i]) + F.length(value)).alias("advance"),
                value.alias("value"),
                F.substring_index(before, "\n", -1).alias("before"),
                F.substring_index(after, "\n", 1).alias("after"),
            )

        return F.transform(values, build_candidate)

    candidates = bind(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
        lambda values: bind(
            F.split(text, CANDIDATE_PATTERN),
            lambda gaps: build_candidates(values, gaps),
        ),
    )
    key_cols = ["doc_id", "path", "digest"]
    end_offset = F.sum("advance").over(Window.partitionBy(*key_cols).orderBy("number"))
    return (
        docs.select(
            "doc_id",
            F.col(path_col).cast("string").alias("path"),
            F.xxhash64(sanitised_text()).alias("digest"),
            sanitised_text().alias("text"),
        )
        .select(*key_cols, F.inline(candidates))
        .distinct()
        .withColumn("start", end_offset - F.length("value"))
        .select("doc_id", "path", "start", "value", "before", "after")
    )


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    unmatched_chars = F.regexp_replace(value, f"(?i){dictionary_pattern}", "")

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "n_chars": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_/.]"),
        "hex_digits": match_ratio("[0-9a-fA-F]"),
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_ratio("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - F.length(unmatched_chars) / length,
        "settings_path": path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
        "sample_path": path.rlike(f"(?i){SAMPLE_PATH_PATTERN}"),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_cue": before.rlike(rf"(?i)({SECRET_CONTEXT_PATTERN})\w*\W*$"),
        "harmless_cue": F.concat_ws(" ", before, after).rlike(
            f"(?i){BENIGN_CONTEXT_PATTERN}"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_as_sql(tree_lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert a Spark ML tree's `toDebugString` lines (If, Else, Predict) to nested SQL."""
    line = next(tree_lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_as_sql(tree_lines, feature_names)
    next(tree_lines)
    return f"if({feature_names[int(feature_idx)]} <= {threshold}D, {left_sql}, {_tree_as_sql(tree_lines, feature_names)})"
