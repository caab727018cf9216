"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage
except the last preserves its input columns and keeps `n_chars` in sync with `text`.
See `blocktally.llm.documents` for how null ids, duplicate rows and empty tables are handled.

Run it with `spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_TABLE`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.llm import bpe
from blocktally.llm.decontamination import mark_contamination
from blocktally.llm.documents import read_table, filter_documents
from blocktally.llm.jaccard import keep_one_per_group
from blocktally.llm.line_dedup import remove_repeated_runs
from blocktally.llm.quality import apply_quality_rules
from blocktally.llm.text import WORD_PATTERN
from blocktally.session import create_session
from blocktally.workspace import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate. Drop null, short, repetitive and boilerplate-heavy documents."""
    return filter_documents(
        docs, lambda df: apply_quality_rules(df).filter("kept"), "source"
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences. Drop a document only if this removes all of its words."""
    should_keep = (F.col("n_lines_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    return filter_documents(
        docs, lambda df: remove_repeated_runs(df).filter(should_keep)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row in each near-duplicate group. Texts with no words are not grouped."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table. Rows with null text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_documents(
        docs, lambda df: mark_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and the decoded text.

    Null text produces no tokens.
    """
    return bpe.round_trip(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new Parquet table for the token ids")
    args = parser.parse_args()
    run(create_session(), args.folder).write.parquet(args.output)
