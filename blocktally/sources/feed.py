"""Parse raw delivery feed lines into typed delivery records."""

from pyspark.sql import DataFrame

from blocktally.functions.notices import (
    extract_notice,
    parse_envelope,
    parse_id,
    parse_key,
    parse_timestamp,
)
from blocktally.operators.fence import fence
from blocktally.operators.ranking import get_latest_records

NOTICE_COLUMNS = ("delivery_id", "builder_pubkey", "inserted_at")

_STATUS_SQL = """
    CASE WHEN notice IS NULL THEN 'malformed'
         WHEN delivery_id IS NULL THEN 'bad_id'
         WHEN builder_pubkey IS NULL THEN 'bad_key'
         WHEN inserted_at IS NULL THEN 'bad_time'
         ELSE 'ok' END
"""


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add `status` and the three parsed notice fields to each line of a batch or streaming feed.

    `status` is 'ok' or the first validation failure; invalid lines never raise. The parsed fields
    are null unless the status is 'ok'.
    """
    parsed = (
        feed.withColumn("envelope", parse_envelope("raw_line"))
        .withColumn("notice", extract_notice("envelope", "raw_line"))
        .withColumns(
            {
                "delivery_id": parse_id("notice.delivery_id"),
                "builder_pubkey": parse_key("notice.builder_pubkey"),
                "inserted_at": parse_timestamp("notice.inserted_at"),
            }
        )
        .selectExpr("*", f"{_STATUS_SQL} AS status")
    )
    field_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in NOTICE_COLUMNS
    )
    # Block predicate pushdown, which would re-parse the line for every field reference.
    return fence(parsed.selectExpr(*feed.columns, "status", *field_exprs))


def get_latest_notices(feed: DataFrame) -> DataFrame:
    """Return the latest valid notice for each delivery, by `line_id`."""
    valid_notices = parse_feed(feed).filter("status = 'ok'").drop("raw_line", "status")
    return get_latest_records(valid_notices, ["delivery_id"], ["line_id"])
