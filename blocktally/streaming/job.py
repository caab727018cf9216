"""Base class and helpers for streaming jobs: checkpoint and table locations, and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blocktally.functions.times import to_micros
from blocktally.sinks import VersionedTable
from blocktally.workspace import configured, small_tasks

# State grows with the number of keys, so every job keeps it in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs. The checkpoint and tables in `folder` must stay together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def start(
        self,
        *streams: DataFrame,
        every: timedelta | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset.

        `settings` override the session config and `STATE_SETTINGS` for this query only. Settings
        that affect the state layout, such as the shuffle partition count, are fixed on first start.
        """
        trigger = (
            {"processingTime": format_interval(every)}
            if every
            else {"availableNow": True}
        )
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with configured(self.spark, {**STATE_SETTINGS, **(settings or {})}):
            return writer.trigger(**trigger).start()

    def catch_up(
        self, *streams: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Process all available input, stop, and return the `result`.

        A backlog can arrive as one very large batch, so `small_tasks` is used to limit task size.
        """
        # A file source splits each batch using its own session's config, not the query's copy.
        with small_tasks(*streams):
            self.start(*streams, settings=settings).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query plan and configure its sink."""

    def _table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, partition_by)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Check whether `table` has committed this batch. Spark replays the last batch on restart."""
    return table.progress().get("batch_id", -1) >= batch_id


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks, windows and triggers."""
    return f"{to_micros(duration)} microseconds"
