"""Daily aggregates that are emitted once, when the watermark reaches the end of the report day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktally.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    TimeGrid,
    timestamp_literal,
    shift_timestamp,
)
from blocktally.operators.counting import count_by_builder, with_report_end
from blocktally.plans.reports.messages import build_daily_messages
from blocktally.rules import REPORT_HOUR
from blocktally.sinks import Outbox
from blocktally.streaming.job import StreamJob, format_interval
from blocktally.workspace import checkpoint

ALLOWED_LATENESS = HOUR


def aggregate_closed_days(
    deliveries: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    report_hour: int = REPORT_HOUR,
) -> DataFrame:
    """Return a stream of (report_end, builder_pubkey, blocks, n_rows) for closed report days.

    A day closes once a delivery at least `lateness` after its end has been seen. Its state, one
    counter per builder, is then evicted, and late rows for that day are dropped.
    """
    # Spark windows are end-exclusive, so a delivery exactly at the end of its day is shifted back
    # one microsecond. The watermark starts at the epoch, so earlier timestamps are clamped to it
    # to avoid being treated as late.
    clamped_time = F.least("inserted_at", shift_timestamp("report_end", -MICROSECOND))
    events = (
        with_report_end(deliveries, TimeGrid(DAY, report_hour * HOUR))
        .withColumn("event_time", F.greatest(clamped_time, timestamp_literal(EPOCH)))
        .select("report_end", "builder_pubkey", "event_time")
        .withWatermark("event_time", format_interval(lateness))
        .withColumn(
            "day",
            F.window(
                "event_time",
                format_interval(DAY),
                startTime=format_interval(report_hour * HOUR),
            ),
        )
    )
    return count_by_builder(events, ["day", "report_end"]).drop("day")


class DailyCountsStream(StreamJob):
    """Appends each closed day's counts to a table using Spark's exactly-once file sink."""

    SCHEMA = "report_end timestamp, builder_pubkey string, blocks bigint, n_rows bigint"

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self.lateness = lateness

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/counts")

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        counts = aggregate_closed_days(deliveries, self.lateness)
        return counts.writeStream.format("parquet").option(
            "path", f"{self.folder}/counts"
        )


class DailyReportsStream(StreamJob):
    """Publishes both daily report messages when a day closes. Replaying a batch is idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        builders: DataFrame,
        aliases: DataFrame,
        lateness: timedelta = ALLOWED_LATENESS,
        outbox: Outbox | None = None,
    ):
        super().__init__(spark, folder)
        self.builders = builders
        self.aliases = aliases
        self.lateness = lateness
        self.outbox = outbox or Outbox(spark, f"{self.folder}/outbox")

    def result(self) -> DataFrame:
        return self.outbox.read().drop("window_end", "page")

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return aggregate_closed_days(
            deliveries, self.lateness
        ).writeStream.foreachBatch(self._publish)

    def _publish(self, closed_days: DataFrame, batch_id: int) -> None:
        counts = checkpoint(closed_days)
        if not counts.isEmpty():
            self.outbox.publish(
                build_daily_messages(counts, self.builders, self.aliases)
            )
