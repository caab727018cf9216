"""Live leaderboard of block share by organisation over a sliding 24-hour window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktally.functions.shares import percent
from blocktally.functions.times import HOUR, HOURS
from blocktally.operators.counting import with_blocks, with_total
from blocktally.operators.ranking import ranking_order, top_k
from blocktally.plans.registry.orgs import sum_blocks_by_org, resolve_orgs
from blocktally.rules import LOOKBACK, ORG_REPORT_SIZE
from blocktally.streaming.job import StreamJob, is_batch_committed


class LiveOrgShareStream(StreamJob):
    """Overwrites the `board` table after every batch.

    The window ends at the maximum event time, rounded up to the hour. It never moves backwards,
    so `hourly_counts` retains only the hours inside it, and rows may arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        builders: DataFrame,
        aliases: DataFrame,
        k: int = ORG_REPORT_SIZE,
    ):
        super().__init__(spark, folder)
        self.orgs = resolve_orgs(builders, aliases)
        self.k = k
        self.hourly_counts = self._table(
            "hourly_counts", "hour bigint, builder_pubkey string, n_rows bigint"
        )
        self.board = self._table(
            "board", "window_end timestamp, org string, blocks bigint, share_pct double"
        )

    def result(self) -> DataFrame:
        return self.board.read()

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        events = deliveries.select("builder_pubkey", "inserted_at")
        return events.writeStream.foreachBatch(self._refresh)

    def _refresh(self, deliveries: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.hourly_counts, batch_id):
            self._add_counts(deliveries, batch_id)
        if progress := self.hourly_counts.progress():
            self.board.overwrite(self._rank(progress["end_hour"]), batch_id=batch_id)

    def _add_counts(self, deliveries: DataFrame, batch_id: int) -> None:
        prev_end_hour = F.lit(self.hourly_counts.progress().get("end_hour"))
        (end_hour,) = deliveries.agg(
            F.greatest(F.max(HOURS.ceil("inserted_at")), prev_end_hour)
        ).first()
        if end_hour is None:
            return
        counts = (
            self.hourly_counts.read()
            .union(
                deliveries.select(
                    HOURS.floor("inserted_at"), "builder_pubkey", F.lit(1)
                )
            )
            .filter(F.col("hour") >= end_hour - LOOKBACK // HOUR)
            .groupBy("hour", "builder_pubkey")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        self.hourly_counts.overwrite(counts, batch_id=batch_id, end_hour=end_hour)

    def _rank(self, end_hour: int) -> DataFrame:
        hourly = self.hourly_counts.read()
        counts = with_blocks(
            hourly.groupBy("builder_pubkey").agg(F.sum("n_rows").alias("n_rows"))
        )
        org_counts = sum_blocks_by_org(counts, self.orgs).filter("blocks > 0")
        return with_total(
            top_k(org_counts, ranking_order("blocks", "org"), self.k), counts
        ).select(
            HOURS.time_of(F.lit(end_hour).cast("bigint")).alias("window_end"),
            "org",
            "blocks",
            percent("blocks", "total").alias("share_pct"),
        )
