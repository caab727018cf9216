"""Intermediate storage that survives executor loss.

All data is written under the shared directory configured by `spark.checkpoint.dir`.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
TASK_BYTES = 16 << 20
# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_GROWTH_FACTOR = 4
MAX_SHUFFLE_PARTITIONS = 1 << 14
_UNKNOWN_SIZE = 2**63 - 1
_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _SINGLE_PROCESS_MASTER.fullmatch(spark.sparkContext.master):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blocktally-"))
    return spark.sparkContext.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation in plans that reuse them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, giving Spark accurate size statistics.

    Use this instead of `checkpoint` in loops. A checkpoint retains its plan's size estimate, and
    joins multiply estimates, so the estimate's digit count grows exponentially until planning stalls.

    Upstream shuffle files are cleaned up once the table is written, so a multi-step job only needs
    enough local disk for its largest step.
    """
    spark = rows.sparkSession
    path = generate_temp_path(spark, "intermediate")
    with configured(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit each task's file or shuffle input to about `TASK_BYTES` within a `with` block.

    Spark sizes tasks by compressed bytes. Long, repeated keys compress so well that a row-level
    sort or aggregation can hold over ten times its task's input size in memory. The shuffle
    partition count scales with the size of `inputs`, and AQE coalesces small partitions. Session
    settings that already give smaller tasks are preserved.
    """
    spark = inputs[0].sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    required_partitions = (
        SHUFFLE_GROWTH_FACTOR * sum(map(_estimate_input_bytes, inputs)) // TASK_BYTES
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), TASK_BYTES
        ),
        advisory_size_key: min(
            parse_bytes(spark.conf.get(advisory_size_key)), TASK_BYTES
        ),
    }
    if (
        n_partitions := min(required_partitions, MAX_SHUFFLE_PARTITIONS)
    ) > sql_conf.numShufflePartitions():
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            n_partitions
        )
    with configured(spark, {key: str(value) for key, value in settings.items()}):
        yield


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a plan's total input size in bytes, ignoring inputs of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size = int(leaf.stats().sizeInBytes())
        if leaf.nodeName() == "LogicalRDD":
            # Checkpoints and micro-batches only have a size estimate, which joins inflate.
            size = min(size, leaf.rdd().getNumPartitions() * TASK_BYTES)
        total_bytes += size if size < _UNKNOWN_SIZE else 0
    return total_bytes


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)
