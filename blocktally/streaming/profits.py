"""Streaming interval join of deliveries with subsequent profit measurements."""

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
    to_micros,
    utc_date,
)
from blocktally.streaming.job import StreamJob, is_batch_committed
from blocktally.workspace import materialise, small_tasks

MATCH_WINDOW = HOUR
ALLOWED_LATENESS = 5 * DAY

_MATCH_SCHEMA = """
    delivery_id bigint, measurement_id bigint, block_number bigint, builder_pubkey string,
    profit bigint
"""
# An event is either a delivery or a measurement. Columns specific to the other type are null.
_EVENT_SCHEMA = f"{_MATCH_SCHEMA}, time timestamp, date date"
_MIN_TIME_SENTINEL = -(2**62)


def match_profits(
    events: DataFrame, match_window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Join each delivery to measurements of its block taken up to `match_window` later.

    Only pairs where at least one side has `is_new` set are returned.
    """
    # Add a time bucket to the join key to avoid skew from repeated block numbers. A measurement
    # early in its bucket can also match a delivery in the previous bucket.
    buckets = TimeGrid(6 * match_window)
    candidate_buckets = F.sequence(
        TimeGrid(buckets.step, match_window).floor("time"), buckets.floor("time")
    )
    deliveries = events.filter("delivery_id IS NOT NULL").withColumn(
        "slice", buckets.floor("time")
    )
    measurements = events.filter("measurement_id IS NOT NULL").select(
        "measurement_id",
        "block_number",
        "profit",
        F.col("time").alias("measured_at"),
        F.col("is_new").alias("newly_measured"),
        F.explode(candidate_buckets).alias("slice"),
    )
    return (
        deliveries.drop("measurement_id", "profit")
        .join(measurements, ["block_number", "slice"])
        .filter(
            f"unix_micros(measured_at) - unix_micros(time) BETWEEN 0 AND {to_micros(match_window)}"
        )
        .filter("is_new OR newly_measured")
    )


class ProfitMatchStream(StreamJob):
    """Appends each pair to `matches` once and buffers rows that can still match in `waiting`.

    The watermark is the earlier of the two streams' maximum event times, minus `lateness`. Later
    batches drop older rows, so a row is buffered only while it could match an event at or after
    the watermark.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.matches = self._table("matches", _MATCH_SCHEMA)
        self.waiting = self._table("waiting", _EVENT_SCHEMA, "date")

    def result(self) -> DataFrame:
        return self.matches.read()

    def _writer(
        self, deliveries: DataFrame, block_profits: DataFrame
    ) -> DataStreamWriter:
        delivery_events = deliveries.selectExpr(
            "delivery_id", "builder_pubkey", "block_number", "inserted_at AS time"
        )
        measurement_events = block_profits.selectExpr(
            "measurement_id",
            "revenue - payout AS profit",
            "block_number",
            "measured_at AS time",
        )
        events = delivery_events.unionByName(
            measurement_events, allowMissingColumns=True
        )
        return events.dropna(subset=["block_number", "time"]).writeStream.foreachBatch(
            self._take
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # `waiting` is committed last, so a replayed batch starts from the same state.
        if is_batch_committed(self.waiting, batch_id):
            return
        max_event_micros = self.waiting.progress().get(
            "newest_micros", [_MIN_TIME_SENTINEL, _MIN_TIME_SENTINEL]
        )
        on_time = batch_df.filter(
            F.unix_micros("time") >= min(max_event_micros) - to_micros(self.lateness)
        )
        buffered = self.waiting.read().drop("date").withColumn("is_new", F.lit(False))
        combined = on_time.withColumn("is_new", F.lit(True)).unionByName(buffered)
        with small_tasks(combined):
            events = materialise(
                combined.groupBy(batch_df.columns).agg(
                    F.every("is_new").alias("is_new")
                )
            )
        if not is_batch_committed(self.matches, batch_id):
            self.matches.accrue(match_profits(events), batch_id=batch_id)

        current_max_micros = events.selectExpr(
            "max(unix_micros(time)) FILTER (WHERE delivery_id IS NOT NULL)",
            "max(unix_micros(time)) FILTER (WHERE measurement_id IS NOT NULL)",
        ).first()
        max_event_micros = [
            old if new is None else max(old, new)
            for old, new in zip(max_event_micros, current_max_micros)
        ]
        watermark = min(max_event_micros) - to_micros(self.lateness)
        delivery_cutoff = watermark - to_micros(MATCH_WINDOW)

        def drop_expired(df: DataFrame) -> DataFrame:
            cutoff_expr = f"if(delivery_id IS NULL, {watermark}L, {delivery_cutoff}L)"
            return df.filter(f"unix_micros(time) >= {cutoff_expr}")

        self.waiting.log(
            drop_expired(events.filter("is_new")).withColumn("date", utc_date("time")),
            drop_expired,
            keep_from=(
                (EPOCH + delivery_cutoff * MICROSECOND).date()
                if delivery_cutoff > 0
                else ""
            ),
            batch_id=batch_id,
            newest_micros=max_event_micros,
        )
