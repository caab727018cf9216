"""Ingest delivery notices from another relay node."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import utc_date
from blocktally.sinks import VersionedTable
from blocktally.sources.feed import NOTICE_COLUMNS, get_latest_notices, parse_feed
from blocktally.workspace import checkpoint

NOTICE_SCHEMA = (
    "delivery_id bigint, builder_pubkey string, inserted_at timestamp, insert_date date"
)
QUARANTINE_SCHEMA = "line_id bigint, raw_line string, status string"

_UPSERT_OUTCOME_SQL = """
    CASE WHEN notice IS NULL THEN 'kept'
         WHEN is_stored IS NULL THEN 'inserted'
         WHEN notice.builder_pubkey = builder_pubkey AND notice.inserted_at = inserted_at
             THEN 'confirmed'
         ELSE 'updated' END
"""


def materialise_parsed_feed(feed: DataFrame) -> DataFrame:
    """Parse and checkpoint the feed so valid and invalid lines can be written separately.

    Only invalid lines retain `raw_line`.
    """
    parsed = parse_feed(feed.select("line_id", "raw_line"))
    raw_line_if_invalid = F.expr("if(status = 'ok', NULL, raw_line)")
    return checkpoint(
        parsed.withColumns(
            {"raw_line": raw_line_if_invalid, "insert_date": utc_date("inserted_at")}
        )
    )


class FeedStore:
    """Stores valid feed lines in date-partitioned `notices` and invalid ones in `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"line_id bigint, {NOTICE_SCHEMA}"
        self.notices = VersionedTable(spark, f"{folder}/notices", schema, "insert_date")
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    def ingest(self, feed: DataFrame) -> None:
        """Append lines not already in either table, so overlapping or replayed feeds are safe."""
        new_lines = materialise_parsed_feed(
            feed.join(self.lines(), "line_id", "left_anti")
        )
        self.notices.append(new_lines.filter("status = 'ok'"))
        self.quarantine.append(new_lines.filter("status != 'ok'"))

    def lines(self) -> DataFrame:
        """Return every stored line with its `status` and, for 'ok' lines, its parsed fields."""
        valid_lines = self.notices.read().withColumn("status", F.lit("ok"))
        all_lines = valid_lines.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select("line_id", "status", *NOTICE_COLUMNS)


def upsert_notices(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate deliveries and upsert the key and timestamp from each id's latest valid notice.

    `outcome` is 'inserted' for a new id, 'updated' if the notice differs from the stored row,
    'confirmed' if it matches, and 'kept' if there is no notice. Other columns keep their stored
    values; a new delivery's `arrived_at` is the notice's `received_at`.
    """
    notices = get_latest_notices(feed).selectExpr(
        "delivery_id", "struct(builder_pubkey, inserted_at, received_at) AS notice"
    )
    existing = deliveries.drop("outcome").dropDuplicates(["delivery_id"])
    merge_exprs = {
        "builder_pubkey": "coalesce(notice.builder_pubkey, builder_pubkey)",
        "inserted_at": "coalesce(notice.inserted_at, inserted_at)",
        "arrived_at": "coalesce(arrived_at, notice.received_at)",
    }
    return (
        existing.withColumn("is_stored", F.lit(True))
        .join(notices, "delivery_id", "full")
        .selectExpr(
            *(f"{merge_exprs.get(name, name)} AS {name}" for name in existing.columns),
            f"{_UPSERT_OUTCOME_SQL} AS outcome",
        )
    )


def merge_feed(deliveries: DataFrame, feed: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table at `path` with the upserted rows. `deliveries` may be read from it."""
    merged = upsert_notices(deliveries, feed)
    table = VersionedTable(merged.sparkSession, path, merged.schema.toDDL())
    table.overwrite(merged)
    return table
