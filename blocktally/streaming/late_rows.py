"""Streaming daily totals that track the late rows a watermark would silently drop."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktally.functions.times import to_micros
from blocktally.operators.counting import with_report_end
from blocktally.sources.schemas import to_ddl, get_column_types
from blocktally.streaming.closed_days import ALLOWED_LATENESS
from blocktally.streaming.job import StreamJob, is_batch_committed
from blocktally.workspace import checkpoint

_DAY_SCHEMA = "report_end timestamp, counted_rows bigint, last_inserted_at timestamp"
_LATE_SCHEMA = f"report_end timestamp, {to_ddl(get_column_types('deliveries'))}"


class LateRowsStream(StreamJob):
    """Counts deliveries per report day and stores those that arrive after their day has closed.

    After each batch, days that ended at least `lateness` before the maximum event time move from
    `open_days` to `closed_days`, where they are immutable. Late rows for them go to `late_rows`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.open_days = self._table("open_days", _DAY_SCHEMA)
        self.closed_days = self._table("closed_days", _DAY_SCHEMA)
        self.late_rows = self._table("late_rows", _LATE_SCHEMA)

    def result(self) -> DataFrame:
        """Return (report_end, counted_rows, late_rows) for each non-empty closed day."""
        on_time = self.closed_days.read().selectExpr(
            "report_end", "counted_rows", "0L AS late"
        )
        late = self.late_rows.read().selectExpr("report_end", "0L", "1L")
        return (
            on_time.union(late)
            .groupBy("report_end")
            .agg(
                F.sum("counted_rows").alias("counted_rows"),
                F.sum("late").alias("late_rows"),
            )
        )

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(self._take)

    def _take(self, deliveries: DataFrame, batch_id: int) -> None:
        # `open_days` is committed last, so a replayed batch starts from the same state.
        if is_batch_committed(self.open_days, batch_id):
            return
        events = with_report_end(deliveries)
        is_late = self._is_closed(self.open_days.progress().get("newest_micros"))
        if not is_batch_committed(self.late_rows, batch_id):
            self.late_rows.accrue(events.filter(is_late), batch_id=batch_id)
        daily_counts = checkpoint(
            self.open_days.read()
            .union(
                events.filter(~is_late).selectExpr("report_end", "1L", "inserted_at")
            )
            .groupBy("report_end")
            .agg(
                F.sum("counted_rows").alias("counted_rows"),
                F.max("last_inserted_at").alias("last_inserted_at"),
            )
        )
        (max_event_micros,) = daily_counts.agg(
            F.unix_micros(F.max("last_inserted_at"))
        ).first()
        is_closed = self._is_closed(max_event_micros)
        if not is_batch_committed(self.closed_days, batch_id):
            self.closed_days.accrue(daily_counts.filter(is_closed), batch_id=batch_id)
        self.open_days.overwrite(
            daily_counts.filter(~is_closed),
            batch_id=batch_id,
            newest_micros=max_event_micros,
        )

    def _is_closed(self, max_event_micros: int | None) -> Column:
        if max_event_micros is None:
            return F.lit(False)
        return F.unix_micros("report_end") <= max_event_micros - to_micros(
            self.lateness
        )
