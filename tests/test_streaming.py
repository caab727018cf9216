"""Test streaming jobs with multiple micro-batches, out-of-order input and restarts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blocktally.cli import STREAMS
from blocktally.functions.times import DAY, HOUR, MICROSECOND, timestamp_literal
from blocktally.sources import Folder
from blocktally.specs import get_specification
from blocktally.streaming import queries
from blocktally.streaming.alerts import ThresholdAlertStream
from blocktally.streaming.closed_days import DailyCountsStream, DailyReportsStream
from blocktally.streaming.job import STATE_SETTINGS
from blocktally.streaming.late_rows import LateRowsStream
from blocktally.streaming.live_share import LiveOrgShareStream
from blocktally.streaming.profits import ProfitMatchStream
from blocktally.streaming.registry import RegistryStream
from tests.comparison import assert_rows, assert_same_table, collect_rows, run_sql
from tests.failures import stopped_before_commit
from tests.tables import END, NOON, add_file, make_deliveries, delivery, make_df


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a landing table and returns that table's stream."""

    def append_rows(rows, table="deliveries"):
        add_file(tmp_path / "landing", table, rows)
        return Folder(spark, tmp_path / "landing").stream(table)

    return append_rows


def read_latest_write(table):
    new_files = set(table.read().inputFiles()) - set(
        table.read(table.version() - 1).inputFiles()
    )
    return table.spark.read.parquet(*new_files)


def count_state_rows(query):
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize(
    "name, query, table",
    [
        ("live-share", queries.stream_live_org_share, "board"),
        ("alerts", queries.stream_threshold_alerts, "earliest"),
        ("feed", queries.stream_feed_ingest, "quarantine"),
        ("registry", queries.stream_registry_upsert, "keys"),
    ],
)
def test_out_of_order_batches_and_crash_do_not_change_result(
    spark, awkward_dir, tmp_path, name, query, table
):
    job_class, (streaming_table,), static_tables = STREAMS[name]
    source = Folder(spark, awkward_dir)
    stream = source.stream(streaming_table, maxFilesPerTrigger="1")
    job = job_class(spark, tmp_path, *source.tables(*static_tables))
    with stopped_before_commit(getattr(job, table)):
        job.catch_up(stream)
    assert_same_table(
        job.catch_up(stream), run_sql(get_specification(query), awkward_dir)
    )
    assert getattr(job, table).progress()["batch_id"] == 2


def test_closed_day_is_emitted_once_and_evicted_from_state(spark, tmp_path, arrive):
    job = DailyCountsStream(spark, tmp_path / "job")
    first_batch = [
        delivery("a", NOON),
        delivery("a", END),
        delivery("b", END + HOUR - MICROSECOND),
    ]
    assert_rows(job.catch_up(arrive(first_batch)), [])
    closed_counts = [(END, "a", 2, 2), (END, None, 0, 1)]
    assert_rows(
        job.catch_up(arrive([delivery(None, NOON), delivery("b", END + HOUR)])),
        closed_counts,
    )

    # The row on the boundary is too late for the day that ends there, but in time for the next.
    last_batch = [
        delivery("a", NOON),
        delivery("a", END),
        delivery("c", NOON + 3 * DAY),
    ]
    assert count_state_rows(job.start(arrive(last_batch))) == 1
    assert_rows(
        job.result(), [*closed_counts, (END + DAY, "a", 2, 2), (END + DAY, "b", 2, 2)]
    )


def test_start_uses_rocksdb_state_store_and_restores_session_config(
    spark, tmp_path, arrive
):
    job = DailyCountsStream(spark, tmp_path / "job")
    partitions_key = "spark.sql.shuffle.partitions"
    stream = arrive([delivery("a", NOON), delivery("a", END + HOUR)])
    query = job.start(stream, settings={partitions_key: "2"})
    assert spark.conf.get(partitions_key) == "8"
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 2 and "rocksdbPutCount" in state.customMetrics
    assert_rows(job.result(), [(END, "a", 1, 1)])


def test_replayed_day_is_published_once(spark, tmp_path, arrive, monkeypatch):
    registry = make_df(spark, "builders", []), make_df(spark, "aliases", [])
    job = DailyReportsStream(spark, tmp_path / "job", *registry)
    stream = arrive([delivery("a", NOON), delivery("a", END + HOUR)])
    publish = job.outbox.publish

    def publish_then_fail(messages_df):
        publish(messages_df)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job.outbox, "publish", publish_then_fail)
        job.catch_up(stream)
    expected = [
        (report, END.date(), 1) for report in ("builder_leaderboard", "org_share")
    ]
    assert_rows(job.catch_up(stream).drop("message"), expected)


def test_late_rows_are_stored_separately_without_changing_closed_counts(
    spark, tmp_path, arrive
):
    job = LateRowsStream(spark, tmp_path / "job")
    first_batch = [delivery("a", NOON), delivery("a", END + HOUR)]
    assert_rows(job.catch_up(arrive(first_batch)), [(END, 1, 0)])
    late_rows = [delivery("a", END), delivery(None, NOON - DAY)]
    stream = arrive([*late_rows, delivery("a", None), delivery("a", END + DAY + HOUR)])
    with stopped_before_commit(job.open_days):
        job.catch_up(stream)
    assert_rows(
        job.catch_up(stream), [(END - DAY, 0, 1), (END, 1, 1), (END + DAY, 2, 0)]
    )
    assert_rows(
        job.late_rows.read().select("delivery_id"), [row[:1] for row in late_rows]
    )


def test_late_row_counts_for_sample_data_in_three_batches(spark, sample_dir, tmp_path):
    deliveries = Folder(spark, sample_dir).table("deliveries")
    cutoffs = datetime(2024, 1, 11, 10), datetime(2024, 1, 18, 12)
    batch_id_col = sum(
        (F.col("arrived_at") >= timestamp_literal(t)).cast("int") for t in cutoffs
    )
    job, counts_by_day, max_time = (
        LateRowsStream(spark, tmp_path / "job"),
        {},
        datetime.min,
    )
    for batch_id in range(3):
        batch_df = deliveries.filter(batch_id_col == batch_id)
        batch_df.write.parquet(str(tmp_path / "deliveries.parquet"), "append")
        result_df = job.catch_up(Folder(spark, tmp_path).stream("deliveries"))
        times = [
            time for (time,) in collect_rows(batch_df.select("inserted_at").dropna())
        ]
        for time in times:
            for end in {
                END - (END - time) // DAY * DAY,
                END + ((time - END) // DAY + 1) * DAY,
            }:
                counts_by_day.setdefault(end, [0, 0])[end + HOUR <= max_time] += 1
        max_time = max(max_time, *times)
    assert any(late_count for _, late_count in counts_by_day.values())
    assert_rows(
        result_df,
        [
            (end, *counts)
            for end, counts in counts_by_day.items()
            if end + HOUR <= max_time
        ],
    )


def test_small_registry_batch_writes_only_changed_keys(spark, tmp_path, arrive):
    job = RegistryStream(spark, tmp_path / "job")
    upserts = [(n, f"key{n}", "upsert", "old", NOON) for n in range(100)]
    job.catch_up(arrive(upserts, "builder_changes"))
    registry_df = job.catch_up(
        arrive([(100, "key7", "upsert", "new", END)], "builder_changes")
    )
    assert_rows(read_latest_write(job.keys).select("builder_pubkey"), [("key7",)])
    assert_rows(registry_df.groupBy("description").count(), [("old", 99), ("new", 1)])


def test_small_delivery_batch_writes_only_changed_rows(spark, tmp_path, arrive):
    job = ThresholdAlertStream(spark, tmp_path / "job", make_df(spark, "builders", []))
    job.catch_up(arrive(make_deliveries({"a": 11, "b": 10, "c": 1, "d": 11})))
    job.catch_up(arrive(make_deliveries({"a": 1, "b": 1, "c": 1}, NOON + HOUR)))
    assert_rows(
        read_latest_write(job.earliest).select("builder_pubkey"), [("b",), ("c",)]
    )
    assert_rows(read_latest_write(job.alerts).select("builder_pubkey"), [("b",)])


def test_live_org_share_evicts_hours_outside_window(spark, tmp_path, arrive):
    registry = make_df(spark, "builders", [("a", "A"), ("b", "B")]), make_df(
        spark, "aliases", []
    )
    job = LiveOrgShareStream(spark, tmp_path / "job", *registry)
    first_batch = [delivery("a", END - MICROSECOND), delivery("a", END)]
    assert_rows(job.catch_up(arrive(first_batch)), [(END, "A", 2, 100.0)])
    shares_df = job.catch_up(
        arrive([delivery("b", END + DAY - MICROSECOND), delivery("b", NOON)])
    )
    assert_rows(shares_df, [(END + DAY, "A", 1, 50.0), (END + DAY, "B", 1, 50.0)])
    assert job.hourly_counts.read().count() == 2


def test_alert_fires_immediately_and_late_row_updates_its_timestamp(
    spark, tmp_path, arrive
):
    job = ThresholdAlertStream(
        spark, tmp_path / "job", make_df(spark, "builders", [("a", "A")] * 2)
    )
    first_batch = [*make_deliveries({"a": 10, "b": 10}), delivery("a", NOON + HOUR)]
    assert_rows(job.catch_up(arrive(first_batch)), [(END, "a", NOON + HOUR, True)])
    alerts_df = job.catch_up(arrive(make_deliveries({"a": 1, "b": 1}, NOON - HOUR)))
    assert_rows(alerts_df, [(END, "a", NOON, True), (END, "b", NOON, False)])


def test_profit_join_matches_across_batches_and_evicts_expired_state(
    spark, tmp_path, arrive
):
    job = ProfitMatchStream(spark, tmp_path / "job", lateness=DAY)
    block = (1, "a", NOON, NOON, 77)
    later_time = NOON + 9 * DAY
    matches_df = job.catch_up(
        arrive([block]), arrive([(1, 77, NOON, 5, 3)], "block_profits")
    )
    assert_rows(matches_df, [(1, 1, 77, "a", 2)])
    measurements = [(2, 77, NOON + HOUR, 5), (3, 77, NOON + HOUR + MICROSECOND)]
    measurements.append((4, 99, later_time))
    deliveries = arrive([block, (2, "a", later_time, later_time, 88)])
    streams = deliveries, arrive(measurements, "block_profits")
    with stopped_before_commit(job.waiting):
        job.catch_up(*streams)
    assert_rows(job.catch_up(*streams), [(1, 1, 77, "a", 2), (1, 2, 77, "a", None)])
    assert_rows(
        job.waiting.read().select("delivery_id", "measurement_id"),
        [(2, None), (None, 4)],
    )
    replayed_streams = arrive([block]), arrive([(1, 77, NOON, 5, 3)], "block_profits")
    assert job.catch_up(*replayed_streams).count() == 2


def test_pre_epoch_rows_match_but_are_not_retained_in_state(spark, tmp_path, arrive):
    times = list(enumerate([datetime(1969, 6, 1), datetime(1970, 1, 1), NOON]))
    job = ProfitMatchStream(spark, tmp_path / "job")
    matches_df = job.catch_up(
        arrive([(n, "a", time, NOON, n) for n, time in times]),
        arrive([(n, n, time, 5, 3) for n, time in times], "block_profits"),
    )
    assert_rows(matches_df, [(n, n, n, "a", 2) for n in range(3)])
    assert_rows(job.waiting.read().select("time"), [(NOON,)] * 2)
