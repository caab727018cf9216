"""Incremental jobs that update tables with the deliveries that arrived since the last run.

Rows are selected by `arrived_at`, not `inserted_at`, so late-arriving rows are picked up by the
next run. Progress is committed atomically with the data, so no row is processed twice.
"""

import uuid
from abc import ABC, abstractmethod
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import (
    EPOCH,
    MICROSECOND,
    as_utc,
    timestamp_literal,
    utc_date,
)
from blocktally.plans.reports.counts import daily_counts
from blocktally.sinks import VersionedTable
from blocktally.sources.schemas import to_ddl, get_column_types
from blocktally.workspace import checkpoint, materialise, small_tasks

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


class IncrementalJob(ABC):
    """Base class for exactly-once processing of deliveries. Each run commits one table version.

    Each run records a watermark before which all arrivals have been processed. More rows may still
    arrive with the latest `arrived_at`, so the watermark stops at that timestamp and never exceeds
    the current time. The next run resumes from there, excluding rows recorded as already processed.
    """

    def __init__(self, table: VersionedTable):
        self.table = table

    def run(
        self, deliveries: DataFrame, arrived_before: datetime | None = None
    ) -> bool:
        """Process arrivals from the previous watermark onward, up to `arrived_before` if given.

        Returns False without writing if earlier runs already covered that range.
        """
        now = datetime.now(UTC)
        progress = self.table.progress()
        watermark = (
            datetime.fromisoformat(progress["arrived_before"])
            if progress
            else _MIN_TIMESTAMP
        )
        arrivals = deliveries.filter(~_arrived_before(watermark))
        previous_overlap = self._taken_beyond_mark(progress, deliveries)
        if arrived_before:
            next_watermark = as_utc(arrived_before)
            if next_watermark > now:
                raise ValueError(
                    "A limit in the future would skip the rows that arrive until then"
                )
            if next_watermark <= watermark:
                return False
            in_range = _arrived_before(next_watermark)
            processed = previous_overlap.filter(in_range)
            next_overlap = previous_overlap.filter(~in_range)
            arrivals = arrivals.filter(in_range)
        else:
            last_arrival = F.unix_micros(
                F.max(F.when(_arrived_before(now), F.col("arrived_at")))
            )
            n_rows, last_micros = arrivals.agg(F.count("*"), last_arrival).first()
            if n_rows == previous_overlap.count():
                return False
            next_watermark = (
                watermark if last_micros is None else EPOCH + last_micros * MICROSECOND
            )
            # Rows at or after the watermark may still be arriving, so checkpoint them to read them
            # only once. Use small tasks because a bulk import may put all rows in that range, and
            # later stages cannot split a checkpoint's partitions.
            with small_tasks(arrivals):
                processed, next_overlap = previous_overlap, checkpoint(
                    arrivals.filter(~_arrived_before(next_watermark))
                )
            arrivals = arrivals.filter(_arrived_before(next_watermark)).union(
                next_overlap
            )
        overlap_dir = f"_taken/{uuid.uuid4().hex}"
        next_overlap.write.parquet(f"{self.table.path}/{overlap_dir}")
        run_no = progress.get("run_no", self.table.version()) + 1
        self._store(
            arrivals,
            processed,
            arrived_before=next_watermark.isoformat(),
            taken=overlap_dir,
            run_no=run_no,
        )
        return True

    def _taken_beyond_mark(
        self, progress: dict[str, Any], deliveries: DataFrame
    ) -> DataFrame:
        if "taken" not in progress:
            return deliveries.limit(0)
        reader = self.table.spark.read.schema(deliveries.schema)
        return reader.parquet(f"{self.table.path}/{progress['taken']}")

    @abstractmethod
    def _store(
        self, arrivals: DataFrame, processed: DataFrame, **progress: Any
    ) -> None:
        """Write `arrivals`, excluding `processed` rows, and record `progress` in one commit."""


class DeliveryLoad(IncrementalJob):
    """Incrementally loads deduplicated deliveries into a table partitioned by `insert_date`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{to_ddl(get_column_types('deliveries'))}, load_no int, insert_date date"
        )
        super().__init__(VersionedTable(spark, path, schema, "insert_date"))

    def summary(self) -> DataFrame:
        """Return the row count, distinct builder count and latest arrival per load and date.

        Each task holds its distinct keys in memory, so the count runs eagerly under `small_tasks`.
        """
        deliveries = self.table.read()
        load_stats = deliveries.groupBy("load_no", "insert_date").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("builder_pubkey").alias("n_builders"),
            F.max("arrived_at").alias("last_arrival"),
        )
        with small_tasks(deliveries):
            return materialise(load_stats)

    def _store(
        self, arrivals: DataFrame, processed: DataFrame, **progress: Any
    ) -> None:
        # Duplicates share an `arrived_at`, so only the stored rows in `processed` can reappear.
        new_deliveries = arrivals.dropDuplicates(["delivery_id"]).join(
            processed, "delivery_id", "left_anti"
        )
        batch = new_deliveries.withColumns(
            {
                "load_no": F.lit(progress["run_no"]),
                "insert_date": utc_date("inserted_at"),
            }
        )
        self.table.append(batch, **progress)


class DailyCountsRefresh(IncrementalJob):
    """Maintains row counts per report day and builder, rewriting only partitions with new rows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "report_end timestamp, builder_pubkey string, n_rows bigint, report_date date"
        super().__init__(VersionedTable(spark, path, schema, "report_date"))

    def changes_since(self, version: int) -> DataFrame:
        """Return all counts with `rows_before` as of `version` and the change type as `outcome`."""
        group_cols = ("report_end", "builder_pubkey")
        previous = self.table.read(version).selectExpr(
            *group_cols, "n_rows AS before", "0L AS now"
        )
        counts = (
            previous.union(self.table.read().selectExpr(*group_cols, "0L", "n_rows"))
            .groupBy(*group_cols)
            .agg(F.sum("before").alias("rows_before"), F.sum("now").alias("n_rows"))
        )
        return counts.selectExpr(
            "*",
            """CASE WHEN rows_before = 0 THEN 'inserted'
                    WHEN rows_before < n_rows THEN 'updated'
                    ELSE 'kept' END AS outcome""",
        )

    def _store(
        self, arrivals: DataFrame, processed: DataFrame, **progress: Any
    ) -> None:
        counts = (
            daily_counts(arrivals)
            .union(daily_counts(processed).withColumn("n_rows", -F.col("n_rows")))
            .groupBy("report_end", "builder_pubkey")
            .agg(F.sum("n_rows").alias("n_rows"))
            .filter("n_rows > 0")
        )
        increments = checkpoint(
            counts.withColumn("report_date", utc_date("report_end"))
        )
        merged = (
            self.table.read_partitions_of(increments)
            .unionByName(increments)
            .groupBy("report_date", "report_end", "builder_pubkey")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        self.table.replace_partitions(merged, **progress)


def _arrived_before(cutoff: datetime) -> Column:
    return F.col("arrived_at") < timestamp_literal(cutoff)
