"""Preconfigured runs of the batch jobs over a directory of tables.

Each run writes to a new directory in the shared checkpoint location and reads its output back.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from blocktally.functions.times import MICROSECOND
from blocktally.jobs import feed, incremental, labelling, publishing, registry
from blocktally.plans import EXAMPLE_AS_OF
from blocktally.plans.reports.custom import SqlReport
from blocktally.sinks import Outbox
from blocktally.sources import Folder
from blocktally.sources.feed import NOTICE_COLUMNS
from blocktally.workspace import generate_temp_path

# Irregular trigger times: on time, a same-day rerun, late after a gap, a minute early, late.
EXAMPLE_STARTS = (
    datetime(2024, 1, 10, 8, 0, tzinfo=UTC),
    datetime(2024, 1, 10, 17, 30, tzinfo=UTC),
    datetime(2024, 1, 13, 8, 5, tzinfo=UTC),
    datetime(2024, 1, 17, 7, 59, tzinfo=UTC),
    datetime(2024, 1, 21, 9, 15, tzinfo=UTC),
)

# Scheduled runs, plus manual runs on the nights before and after one of them.
EXAMPLE_SCHEDULE = (
    (publishing.publish_due_reports, datetime(2024, 1, 13, 8, 5, tzinfo=UTC)),
    (publishing.publish_reports, datetime(2024, 1, 21, 1, 0, tzinfo=UTC)),
    (publishing.publish_due_reports, datetime(2024, 1, 21, 8, 5, tzinfo=UTC)),
    (publishing.publish_reports, datetime(2024, 1, 22, 1, 0, tzinfo=UTC)),
)
EXAMPLE_SQL_STATEMENTS = {
    "broken": "SELECT * FROM no_such_table",
    "hourly_blocks": """
        SELECT pmod(unix_seconds(inserted_at), 86400) div 3600 AS hour, count(*) AS blocks
        FROM deliveries
        GROUP BY hour
        ORDER BY hour
    """,
    "measured_revenue": """
        SELECT count(*) AS measurements, sum(CAST(revenue AS decimal(28))) AS revenue
        FROM block_profits
        WHERE measured_at BETWEEN :window_start AND :window_end
    """,
}

# Cutoffs for successive loads: the second is retried, and the last loads all remaining rows.
EXAMPLE_LOAD_TIMES = (
    datetime(2024, 1, 11, 8, tzinfo=UTC),
    EXAMPLE_AS_OF,
    EXAMPLE_AS_OF,
    None,
)

TOP_EARNERS_SQL = """
    WITH delivered AS (
        SELECT block_number, max_by(builder_pubkey, delivery_id) AS builder_pubkey
        FROM deliveries
        WHERE inserted_at BETWEEN :window_start AND :window_end
        GROUP BY block_number
    ), measured AS (
        SELECT block_number, max_by(revenue - payout, measurement_id) AS profit
        FROM block_profits
        WHERE revenue IS NOT NULL AND payout IS NOT NULL
        GROUP BY block_number
    ), earnings AS (
        SELECT builder_pubkey, count(*) AS blocks, sum(profit) AS profit
        FROM delivered JOIN measured USING (block_number)
        GROUP BY builder_pubkey
    ), registry AS (
        SELECT builder_pubkey, min(description) AS description
        FROM builders
        WHERE description != ''
        GROUP BY builder_pubkey
    ), named AS (
        SELECT description, sum(blocks) AS blocks, sum(profit) AS profit
        FROM earnings JOIN registry USING (builder_pubkey)
        GROUP BY description
    )
    SELECT coalesce(alias_org, description) AS org,
        sum(blocks) AS measured_blocks, sum(profit) AS total_profit
    FROM named LEFT JOIN aliases USING (description)
    GROUP BY org
    ORDER BY total_profit DESC, org
    LIMIT 10
"""


def daily_stats_run(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Publish both reports for one day as messages."""
    outbox = Outbox(spark, generate_temp_path(spark, "outbox"))
    publishing.publish_reports(Folder(spark, data_dir), outbox, as_of)
    return outbox.read().select("report", "report_date", "message")


def daily_stats_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job at irregular times; each run idempotently publishes the latest due day."""
    source = Folder(spark, data_dir)
    outbox = Outbox(spark, generate_temp_path(spark, "outbox"))
    for run_time in EXAMPLE_STARTS:
        publishing.publish_due_reports(source, outbox, run_time)
    return outbox.read().drop("window_end", "page")


def scheduled_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with three extra SQL reports, one of which fails and is logged."""
    source = Folder(spark, data_dir)
    outbox = Outbox(spark, generate_temp_path(spark, "outbox"))
    sql_reports = [
        SqlReport(name, name, sql) for name, sql in EXAMPLE_SQL_STATEMENTS.items()
    ]
    for publish, run_time in EXAMPLE_SCHEDULE:
        try:
            publish(source, outbox, run_time, [*sql_reports, *publishing.REPORTS])
        except ExceptionGroup as failures:
            if len(failures.exceptions) > 1:
                raise
            logging.getLogger(__name__).error("%s at %s", failures.message, run_time)
    return outbox.read().drop("window_rows", "page")


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both reports for all days, then overwrite only the latest day."""
    source = Folder(spark, data_dir)
    outbox = Outbox(spark, generate_temp_path(spark, "outbox"))
    publishing.backfill(source, outbox)
    publishing.backfill(source, outbox, latest_only=True)
    return outbox.read().select("report", "report_date", "message")


def report_outbox(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Backfill the outbox from two overlapping date ranges without duplicating the shared day."""
    source = Folder(spark, data_dir)
    outbox = Outbox(spark, generate_temp_path(spark, "outbox"))
    publishing.backfill(source, outbox, last_day=as_of.date())
    publishing.backfill(source, outbox, first_day=as_of.date())
    return outbox.read().drop("window_end", "page")


def custom_sql_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Publish one day's most profitable orgs as a report defined only by a title and SQL query."""
    outbox = Outbox(spark, generate_temp_path(spark, "outbox"))
    report = SqlReport(
        "top_earners", "Most profitable builder orgs, past 24h", TOP_EARNERS_SQL
    )
    publishing.publish_reports(Folder(spark, data_dir), outbox, as_of, [report])
    return outbox.read().select("report", "report_date", "page", "message")


def labelled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivery with its organisation to a table partitioned by date."""
    tables = Folder(spark, data_dir).tables("deliveries", "builders", "aliases")
    return labelling.publish_labelled_deliveries(
        *tables, generate_temp_path(spark, "labelled")
    ).read()


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's valid notices, and quarantine invalid lines with their rejection reason."""
    store = feed.FeedStore(spark, generate_temp_path(spark, "feed"))
    store.ingest(Folder(spark, data_dir).table("delivery_feed"))
    return store.lines()


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's additions and corrections into the deliveries and write the result."""
    tables = Folder(spark, data_dir).tables("deliveries", "delivery_feed")
    merged = feed.merge_feed(*tables, generate_temp_path(spark, "merged"))
    return merged.read().select(*NOTICE_COLUMNS, "outcome")


def deliveries_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads of deliveries, retrying one, and summarise what each added."""
    deliveries = Folder(spark, data_dir).table("deliveries")
    load = incremental.DeliveryLoad(spark, generate_temp_path(spark, "deliveries"))
    for cutoff in EXAMPLE_LOAD_TIMES:
        load.run(deliveries, arrived_before=cutoff)
    return load.summary()


def daily_counts_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXAMPLE_AS_OF
) -> DataFrame:
    """Write daily counts up to `as_of`, then merge in the deliveries that arrived later."""
    deliveries = Folder(spark, data_dir).table("deliveries")
    refresh = incremental.DailyCountsRefresh(
        spark, generate_temp_path(spark, "daily-counts")
    )
    refresh.run(deliveries, arrived_before=as_of + MICROSECOND)
    initial_version = refresh.table.version()
    refresh.run(deliveries)
    return refresh.changes_since(initial_version)


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry with all valid changes applied, and quarantine the invalid ones."""
    store = registry.RegistryStore(spark, generate_temp_path(spark, "registry"))
    store.merge(*Folder(spark, data_dir).tables("builders", "builder_changes"))
    return store.registry.read()
