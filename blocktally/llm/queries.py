"""Queries that run each operator with default settings on a directory's full `documents` table.

Texts, tokens and files are summarised as counts and checksums, which can be compared between runs.
Operators that write output do so under `spark.checkpoint.dir`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.llm import bpe
from blocktally.llm.decontamination import mark_contamination
from blocktally.llm.documents import read_table, sanitised_text
from blocktally.llm.jaccard import near_duplicate_groups
from blocktally.llm.license_templates import KEY_PHRASES
from blocktally.llm.licenses import scan_licenses
from blocktally.llm.line_dedup import remove_repeated_runs
from blocktally.llm.quality import STATISTICS, apply_quality_rules
from blocktally.llm.sharding import ShardedCorpus, document_size
from blocktally.llm.substring_dedup import remove_repeated_passages
from blocktally.llm.token_store import TokenStore
from blocktally.workspace import generate_temp_path

N_SHARDS = 40


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality flags and amount of boilerplate removed."""
    annotated = apply_quality_rules(read_table(spark, data_dir))
    result_cols = "base_failed", "kept", "n_lines_removed", "n_words_removed"
    return annotated.select("doc_id", *STATISTICS, *result_cols)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate runs of lines, and the removed line numbers."""
    cleaned = remove_repeated_runs(read_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_lines", "n_lines_removed")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `N_SHARDS` shards of similar byte size and return each document's shard assignment.

    `slot` is the document's position in its shard. `grown_shard` is always null: assignment depends
    on byte sizes, not just ids, so it cannot be predicted for one additional shard.
    """
    docs = read_table(spark, data_dir)
    corpus = ShardedCorpus(spark, generate_temp_path(spark, "shards"))
    return corpus.write(docs, corpus.rebalance(docs, N_SHARDS)).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(sanitised_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, generate_temp_path(spark, "tokens"))
    store.write(read_table(spark, data_dir))
    return store.documents().selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir)).drop("ids")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and highest similarity score.

    `n_base`, `first_word`, `last_word` and `base_labels` cover key phrase matches only.
    """
    spans = F.col("licenses")
    key_phrase_spans = F.filter(spans, lambda span: span.template < len(KEY_PHRASES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(key_phrase_spans).cast("long").alias("n_base"),
        F.array_min(key_phrase_spans.first_word).alias("first_word"),
        F.array_max(key_phrase_spans.first_word).alias("last_word"),
        format_labels(key_phrase_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.similarity), F.lit(0.0)).alias("score"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate passages, and the removed spans."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_spans", "n_chars_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the `benchmark` items it leaks."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select("doc_id", "contaminated", "leaks")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir))
