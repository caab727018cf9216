"""The outbox, versioned tables and the shared working folder."""

from datetime import date
from types import SimpleNamespace

import pytest

from blocktally.filesystem import FileSystem
from blocktally.functions.times import report_end_on
from blocktally.operators.joins import is_broadcastable
from blocktally.sinks import Outbox, VersionedTable, outbox, versioned
from blocktally.workspace import CHECKPOINT_DIR, materialise, get_shared_folder
from tests.comparison import assert_rows
from tests.tables import make_df

SCHEMA = "n int, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_publish_overwrites_only_matching_report_and_day(spark, tmp_path):
    def make_message(report, day, text, page=1):
        return (report, day, report_end_on(day).replace(tzinfo=None), 0, page, text)

    sink = Outbox(spark, tmp_path / "outbox")
    assert_rows(sink.read(), [])
    retained_rows = [
        make_message("a", TUESDAY, "kept"),
        make_message("b", MONDAY, "kept"),
    ]
    stale_rows = [make_message("a", MONDAY, "old", page) for page in (1, 2)]
    sink.publish(make_df(spark, outbox.SCHEMA, stale_rows + retained_rows))
    sink.publish(make_df(spark, outbox.SCHEMA, [make_message("a", MONDAY, "new")]))
    assert_rows(sink.read(), [make_message("a", MONDAY, "new"), *retained_rows])
    report_ends = (
        report_end_on(MONDAY),
        report_end_on(MONDAY, hour=9),
        report_end_on(TUESDAY),
    )
    assert [sink.holds("b", end) for end in report_ends] == [True, False, False]


def test_current_version_is_found_without_listing_history(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(FileSystem, "_matches")
    table = VersionedTable(spark, tmp_path, SCHEMA)
    for version in range(19):
        assert table.version() == version
        table._commit(versioned.Version(version), [], {})


def test_log_drops_expired_partitions_and_compacts_periodically(
    spark, tmp_path, monkeypatch
):
    def get_max_per_day(df):
        return df.groupBy("day").max("n").toDF("day", "n")

    monkeypatch.setattr(versioned, "APPENDS_PER_COMPACTION", 2)
    table = VersionedTable(spark, tmp_path, SCHEMA, "day")
    table.log(make_df(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY)]), get_max_per_day)
    table.log(
        make_df(spark, SCHEMA, [(4, TUESDAY)]), get_max_per_day, keep_from=TUESDAY
    )
    assert_rows(table.read(), [(2, TUESDAY), (4, TUESDAY)])
    table.log(make_df(spark, SCHEMA, [(3, TUESDAY)]), get_max_per_day)
    assert_rows(table.read(), [(4, TUESDAY)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_append_only_table_limits_active_directories(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(versioned, "APPENDS_PER_COMPACTION", 2)
    table = VersionedTable(spark, tmp_path, SCHEMA, partition_by)
    rows = list(enumerate([MONDAY, TUESDAY, None] * 2))
    active_dirs = []
    for row in rows:
        table.accrue(make_df(spark, SCHEMA, [row]), batch_id=row[0])
        active_dirs.append(
            set(map(str, tmp_path.glob("write=*"))) - set(table.unused_folders())
        )
    assert list(map(len, active_dirs)) == [1, 2, 2, 3, 2, 3]
    assert active_dirs[0] < active_dirs[-1]
    table.accrue(make_df(spark, SCHEMA, []), batch_id=6)
    assert_rows(table.read(), rows)
    assert_rows(table.read(version=4), rows[:4])
    assert table.progress() == {"batch_id": 6}


def test_versioned_table_append_replace_overwrite_and_time_travel(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA, "day")
    initial_rows = [(1, MONDAY), (2, TUESDAY), (3, None)]
    table.append(make_df(spark, SCHEMA, initial_rows))
    table.append(make_df(spark, SCHEMA, [(4, MONDAY)]))
    updates_df = make_df(spark, SCHEMA, [(5, MONDAY), (6, None)])
    assert_rows(
        table.read_partitions_of(updates_df), [(1, MONDAY), (4, MONDAY), (3, None)]
    )
    table.replace_partitions(updates_df, batch_id=7)

    reopened = VersionedTable(spark, tmp_path, SCHEMA, "day")
    assert (reopened.version(), reopened.progress()) == (3, {"batch_id": 7})
    assert_rows(reopened.read(), [(5, MONDAY), (2, TUESDAY), (6, None)])
    reopened.overwrite(reopened.read().filter("n = 2"))
    assert_rows(reopened.read(), [(2, TUESDAY)])
    assert_rows(reopened.read(version=1), initial_rows)


def test_compaction_preserves_rows_and_progress_and_releases_old_directories(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, SCHEMA, "day")
    for n in range(2):
        table.append(make_df(spark, SCHEMA, [(n, MONDAY)]), batch_id=n)
    appended_dirs = sorted(map(str, tmp_path.glob("write=*")))
    assert table.unused_folders() == []
    table.compact()
    assert_rows(table.read(), [(0, MONDAY), (1, MONDAY)])
    assert (len(table.read().inputFiles()), table.progress()) == (1, {"batch_id": 1})
    assert table.unused_folders() == appended_dirs


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "n bigint")
    table.overwrite(spark.range(1).toDF("n"), step=1)
    with pytest.raises(Exception, match="halfway"):
        table.overwrite(
            spark.range(99).selectExpr("if(id < 98, id, raise_error('halfway')) AS n")
        )
    assert_rows(table.read(), [(0,)])
    assert table.progress() == {"step": 1}


def test_materialised_result_has_accurate_size_estimate(spark):
    large_df = spark.range(100_000)
    assert is_broadcastable(materialise(large_df.join(large_df, "id").filter("id < 3")))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
