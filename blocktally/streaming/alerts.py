"""Intraday alerts for builders that exceed the leaderboard threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktally.functions.times import utc_date
from blocktally.operators.counting import with_report_end
from blocktally.operators.joins import broadcast_if_small
from blocktally.operators.ranking import get_latest_records, top_k
from blocktally.plans.registry.orgs import get_registered_keys
from blocktally.rules import BLOCK_THRESHOLD
from blocktally.streaming.job import StreamJob, is_batch_committed
from blocktally.workspace import materialise, small_tasks

_ALERT_KEY_COLUMNS = ["report_date", "report_end", "builder_pubkey"]
_ENTRY_SCHEMA = (
    "report_date date, report_end timestamp, builder_pubkey string, batch_id bigint"
)


class ThresholdAlertStream(StreamJob):
    """Emits an alert for each report day and builder key with more than `threshold` deliveries.

    `qualified_at` is the timestamp of the delivery that exceeded the threshold. Arbitrarily late
    data can move it earlier, so the first `threshold + 1` timestamps per day and key are stored in
    the `earliest` table rather than in memory. Each batch appends only changed entries to
    `earliest` and `alerts`, and the entry with the highest batch id takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        builders: DataFrame,
        threshold: int = BLOCK_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.builders = builders
        self.threshold = threshold
        self.earliest = self._table(
            "earliest", f"{_ENTRY_SCHEMA}, times array<timestamp>", "report_date"
        )
        self.alerts = self._table(
            "alerts",
            f"{_ENTRY_SCHEMA}, qualified_at timestamp, registered boolean",
            "report_date",
        )

    def result(self) -> DataFrame:
        return _get_latest_entries(self.alerts.read()).drop("report_date", "batch_id")

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        valid_deliveries = deliveries.select("builder_pubkey", "inserted_at").dropna()
        events = with_report_end(valid_deliveries).withColumn(
            "report_date", utc_date("report_end")
        )
        return events.writeStream.foreachBatch(self._take)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # `earliest` is committed last, so a replayed batch computes the same changes.
        if is_batch_committed(self.earliest, batch_id):
            return
        with small_tasks(batch_df):
            updates = materialise(
                self._changed_times(batch_df).withColumn("batch_id", F.lit(batch_id))
            )
        if not is_batch_committed(self.alerts, batch_id):
            self.alerts.log(
                self._alerts_of(updates), _get_latest_entries, batch_id=batch_id
            )
        self.earliest.log(updates, _get_latest_entries, batch_id=batch_id)

    def _changed_times(self, batch_df: DataFrame) -> DataFrame:
        """Return the new (`times`) and old (`before`) earliest timestamps per changed day and key."""
        max_timestamps = self.threshold + 1
        incoming = materialise(
            top_k(batch_df, [F.asc("inserted_at")], max_timestamps, _ALERT_KEY_COLUMNS)
            .groupBy(*_ALERT_KEY_COLUMNS)
            .agg(F.collect_list("inserted_at").alias("added"))
        )
        batch_keys = broadcast_if_small(incoming.select(*_ALERT_KEY_COLUMNS))
        existing = self.earliest.read_partitions_of(incoming).join(
            batch_keys, _ALERT_KEY_COLUMNS, "left_semi"
        )
        merged_times = F.concat("added", F.coalesce("before", F.array()))
        return (
            incoming.join(
                _get_latest_entries(existing).selectExpr(
                    *_ALERT_KEY_COLUMNS, "times AS before"
                ),
                _ALERT_KEY_COLUMNS,
                "left",
            )
            .withColumn("times", F.slice(F.sort_array(merged_times), 1, max_timestamps))
            .filter("times IS DISTINCT FROM before")
            .drop("added")
        )

    def _alerts_of(self, updates: DataFrame) -> DataFrame:
        changed_alerts = updates.withColumn(
            "qualified_at", F.get("times", self.threshold)
        ).filter(f"qualified_at IS DISTINCT FROM get(before, {self.threshold})")
        builder_keys = broadcast_if_small(changed_alerts.select("builder_pubkey"))
        registered_keys = get_registered_keys(
            self.builders.join(builder_keys, "builder_pubkey", "left_semi")
        )
        enriched = changed_alerts.join(
            registered_keys.withColumn("registered", F.lit(True)),
            "builder_pubkey",
            "left",
        )
        return enriched.fillna({"registered": False})


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return get_latest_records(entries, _ALERT_KEY_COLUMNS, ["batch_id"])
