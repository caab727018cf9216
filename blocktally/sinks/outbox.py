"""Outbox table of report messages, consumed by a chat or email relay."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.filesystem import FileSystem
from blocktally.functions.times import as_utc, timestamp_literal

OUTBOX_COLUMNS = (
    "report",
    "report_date",
    "window_end",
    "window_rows",
    "page",
    "message",
)
SCHEMA = """
    report string, report_date date, window_end timestamp, window_rows bigint, page int,
    message string
"""
PARTITION_COLUMNS = ("report", "report_date")


class Outbox:
    """A plain Parquet table partitioned by report and date.

    Each partition contains one message, or several numbered by `page` from 1 for a long report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)

    def publish(self, messages: DataFrame) -> None:
        """Write messages, overwriting only their (report, report_date) partitions."""
        writer = messages.select(*OUTBOX_COLUMNS).write.partitionBy(*PARTITION_COLUMNS)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def holds(self, report: str, window_end: datetime) -> bool:
        """Return whether the report exists for this exact `window_end`, not just the same date."""
        partition_dir = f"report={report}/report_date={as_utc(window_end).date()}"
        if not self._files.exists(partition_dir):
            return False
        df = self.spark.read.schema("window_end timestamp").parquet(
            f"{self.path}/{partition_dir}"
        )
        return not df.filter(
            F.col("window_end") == timestamp_literal(window_end)
        ).isEmpty()

    def read(self) -> DataFrame:
        """Read all messages, or return an empty DataFrame if none have been published."""
        paths = [self.path] if self._files.exists() else []
        return self.spark.read.schema(SCHEMA).parquet(*paths).select(*OUTBOX_COLUMNS)
