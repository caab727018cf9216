"""Streaming ingestion of raw notices into typed delivery records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blocktally.jobs.feed import (
    NOTICE_SCHEMA,
    QUARANTINE_SCHEMA,
    materialise_parsed_feed,
)
from blocktally.sources.feed import NOTICE_COLUMNS
from blocktally.streaming.job import StreamJob, is_batch_committed


class FeedStream(StreamJob):
    """Appends deduplicated valid notices to `notices` and invalid lines to `quarantine`.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state of a streaming
    deduplication. Each batch is anti-joined against the target table instead. Duplicates share the
    same `inserted_at`, so only the date partitions present in the batch are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.notices = self._table("notices", NOTICE_SCHEMA, "insert_date")
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        return self.notices.read().select(*NOTICE_COLUMNS)

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(self._take)

    def _take(self, feed: DataFrame, batch_id: int) -> None:
        parsed_lines = materialise_parsed_feed(feed)
        if not is_batch_committed(self.notices, batch_id):
            valid = parsed_lines.filter("status = 'ok'").select(
                *NOTICE_COLUMNS, "insert_date"
            )
            existing = self.notices.read_partitions_of(valid)
            new_notices = valid.distinct().join(existing, valid.columns, "left_anti")
            self.notices.accrue(new_notices, batch_id=batch_id)
        if not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.accrue(
                parsed_lines.filter("status != 'ok'"), batch_id=batch_id
            )
