"""Test reading input tables from files, the catalog and a database."""

import re
import uuid
from calendar import timegm
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from blocktally.functions.times import DAY, HOUR, MICROSECOND, TimeWindow, utc_date
from blocktally.jobs.incremental import DeliveryLoad
from blocktally.jobs.publishing import backfill, publish_reports
from blocktally.plans.audits.sources import count_check
from blocktally.sources import Catalog, Folder, MissingColumns
from blocktally.streaming.closed_days import DailyCountsStream
from tests.comparison import assert_rows
from tests.failures import stopped_before_commit
from tests.tables import END, NOON, make_arrow_table, delivery, make_df

COLUMNS = ("delivery_id", "builder_pubkey", "inserted_at")

# As local times in the tests' time zone, the first does not exist and the second is ambiguous.
DST_TRANSITIONS = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)]
IN_WINDOW_ROWS = [
    (1, "a", END - DAY),
    (2, " A ", END - 12 * HOUR),
    (2, " A ", END - 12 * HOUR),
    (3, "", END - MICROSECOND),
    *((30 + n, key, END - MICROSECOND) for n, key in enumerate([" ", "a", "a ", "A"])),
    (400, None, END),
]
OUT_OF_WINDOW_ROWS = [
    (5, "a", END - DAY - MICROSECOND),
    (6, "a", END + MICROSECOND),
    (-7, "a", None),
]
OUT_OF_WINDOW_ROWS += [(8 + n, "a", time) for n, time in enumerate(DST_TRANSITIONS)]
BUILDERS = [
    ("0x0a", "low"),
    ("0x8000", "on a cut"),
    ("0xff", None),
    ("Z", ""),
    (None, "no key"),
]
DATABASE_TABLES = {
    "blocks": (
        "delivery_id BIGINT, builder_pubkey VARCHAR(99), inserted_at TIMESTAMP",
        IN_WINDOW_ROWS + OUT_OF_WINDOW_ROWS,
    ),
    "builders": ("builder_pubkey VARCHAR(99), description VARCHAR(99)", BUILDERS),
}


@pytest.fixture(scope="module")
def database_url(spark):
    """Populate an in-memory database using Spark's bundled Derby and return its JDBC URL."""
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    utc_calendar = java.util.Calendar.getInstance(java.util.TimeZone.getTimeZone("UTC"))
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for table, (columns, rows) in DATABASE_TABLES.items():
        connection.createStatement().execute(f"CREATE TABLE {table} ({columns})")
        placeholders = ", ".join("?" * len(rows[0]))
        statement = connection.prepareStatement(
            f"INSERT INTO {table} VALUES ({placeholders})"
        )
        for row in rows:
            for position, value in enumerate(row, 1):
                if isinstance(value, datetime):
                    timestamp = java.sql.Timestamp(timegm(value.timetuple()) * 1000)
                    timestamp.setNanos(value.microsecond * 1000)
                    statement.setTimestamp(position, timestamp, utc_calendar)
                else:
                    statement.setString(position, None if value is None else str(value))
            statement.execute()
    connection.close()
    return url


def test_missing_tables_and_columns_raise_errors(spark, tmp_path):
    pq.write_table(
        make_arrow_table("builder_pubkey string", [("a",)]),
        tmp_path / "builders.parquet",
    )
    source = Folder(spark, tmp_path)
    with pytest.raises(AnalysisException, match="deliveries.parquet"):
        source.table("deliveries")
    with pytest.raises(MissingColumns, match="builders lacks description"):
        source.table("builders")
    with pytest.raises(MissingColumns, match="builders lacks description"):
        source.stream("builders")
    assert_rows(source.table("builders", ["builder_pubkey"]), [("a",)])


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    path = tmp_path / "deliveries.parquet"
    pq.write_table(
        pa.table({"inserted_at": pa.array(DST_TRANSITIONS, pa.timestamp("us"))}), path
    )
    session = spark.newSession()
    session.read.parquet(str(path)).createTempView("blocks")
    for source in (
        Folder(session, tmp_path),
        Catalog(session, {"deliveries": "blocks"}),
    ):
        assert_rows(
            source.table("deliveries", ["inserted_at"]), [(t,) for t in DST_TRANSITIONS]
        )


def test_time_window_reads_only_matching_date_partitions(spark, tmp_path):
    for time in (NOON, END, END + DAY):
        partition = tmp_path / f"deliveries.parquet/insert_date={time.date()}"
        partition.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("deliveries", [delivery("a", time)]),
            partition / "0.parquet",
        )
    # Corrupt the last partition so the read fails unless it is pruned.
    (partition / "0.parquet").write_text("not Parquet")
    window_df = Folder(spark, tmp_path).deliveries_in(TimeWindow.ending(END))
    assert_rows(window_df, [("a", NOON), ("a", END)])


def test_partitioned_table_can_be_streamed(spark, tmp_path):
    deliveries = make_df(
        spark, "deliveries", [delivery("a", NOON), delivery("a", END + HOUR)]
    )
    dated_df = deliveries.withColumn("insert_date", utc_date("inserted_at"))
    dated_df.write.partitionBy("insert_date").parquet(
        str(tmp_path / "deliveries.parquet")
    )
    job = DailyCountsStream(spark, tmp_path / "job")
    assert_rows(
        job.catch_up(Folder(spark, tmp_path).stream("deliveries")), [(END, "a", 1, 1)]
    )


def test_versioned_table_is_read_at_last_committed_version(spark, tmp_path):
    deliveries = make_df(spark, "deliveries", [delivery("a", NOON), delivery("b", END)])
    load = DeliveryLoad(spark, tmp_path / "deliveries.parquet")
    load.run(deliveries, arrived_before=END)
    load.table.compact()
    with stopped_before_commit(load.table):
        load.run(deliveries)
    source = Folder(spark, tmp_path)
    assert_rows(source.deliveries_in(TimeWindow.ending(END)), [("a", NOON)])
    with pytest.raises(ValueError, match="versioned table"):
        source.stream("deliveries")
