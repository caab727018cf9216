"""Document conventions and helpers shared by all operators.

- Null text is treated as empty. Texts are always processed in full.
- Documents are ordered by `doc_id`, nulls last. "Earlier" always refers to this order.
- Rows with the same id and text are one document: they get the same result and do not count as
  duplicates of each other. Rows that share only an id are separate documents, ordered by text hash.
- An operator that adds columns replaces input columns of the same name, and keeps all others.
- Empty input produces an empty result with the usual schema.
- Texts, lines and shingles are compared by 64-bit hashes.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.operators.joins import find_hot_keys_from_counts, lookup
from blocktally.workspace import materialise

DOC_KEY = ["place", "digest"]
LAST_SORT_POSITION = 2**63 - 1


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def sanitised_text() -> Column:
    """Return the `text` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def key_columns(*extra_cols: Column) -> list[Column]:
    """Return the `DOC_KEY` columns that identify and order documents.

    `extra_cols` are included in the hash, so documents that differ in them get different keys.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_SORT_POSITION)).alias(
            "place"
        ),
        F.xxhash64(sanitised_text(), *extra_cols).alias("digest"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and sanitised `text` for every row.

    Exploding the result hashes each text once rather than once per output row.
    """
    return docs.select(*key_columns(), sanitised_text().alias("text"))


def annotate_documents(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    key_cols: list[Column] | None = None,
) -> DataFrame:
    """Left-join `results` to `docs` and add the columns returned by `build_columns`.

    `build_columns` receives the document's row of `results` as a struct, or null if it has none.
    `results` must have the `DOC_KEY` columns and at most one row per document. It grows with the
    corpus, so it is never broadcast and the query plan is the same at any scale.
    """
    join_key, result_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "found"))
    result_structs = results.select(
        F.struct(*DOC_KEY).alias(join_key),
        F.struct(*results.drop(*DOC_KEY).columns).alias(result_col),
    )
    return (
        docs.withColumn(join_key, F.struct(*(key_cols or key_columns())))
        .join(result_structs.hint("merge"), join_key, "left")
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(join_key, result_col)
    )


def filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *extra_cols: str
) -> DataFrame:
    """Return the rows that `operator` keeps, with its output text and only the columns of `docs`.

    The operator receives `doc_id`, `text` and `extra_cols`, so it cannot overwrite other columns.
    If `docs` has an `n_chars` column, it is recomputed for rows whose text changed.
    """
    filtered = operator(
        docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("original"))
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        unchanged = F.col("text").eqNullSafe(F.col("original.text"))
        row = row.withField("n_chars", F.when(unchanged, row.n_chars).otherwise(length))
    return filtered.select(row.alias("row")).select("row.*")


def find_duplicates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the rows whose `key` occurs more than once, each with its group's `aggregates`.

    Tolerates any key skew: groups are partially aggregated within each task, and hot keys are
    salted when joined back. `df` is read twice.
    """
    groups = df.groupBy(key).agg(F.count("*").alias("count"), *aggregates)
    duplicates = materialise(groups.filter("count > 1"))
    return lookup(
        df, duplicates, key, find_hot_keys_from_counts(duplicates, key)
    ).filter("count > 1")


def find_later_occurrences(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return all but the first row for each `key`, ordering by document and then `position_col`."""
    sort_key = F.struct(*DOC_KEY, position_col)
    duplicates = find_duplicates(df, key, F.min(sort_key).alias("earliest"))
    return duplicates.filter(sort_key > F.col("earliest")).select(*df.columns)
