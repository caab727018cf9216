"""Tests for batch job failure handling, idempotency and recovery."""

import json
from datetime import UTC, date, datetime
from itertools import accumulate

import pytest
from pyspark.errors import ParseException

from blocktally.functions.times import DAY, HOUR, MICROSECOND
from blocktally.jobs import queries
from blocktally.jobs.feed import FeedStore, merge_feed
from blocktally.jobs.incremental import DailyCountsRefresh, DeliveryLoad
from blocktally.jobs.labelling import publish_labelled_deliveries
from blocktally.jobs.publishing import (
    REPORTS,
    latest_due_date,
    publish_due_reports,
    publish_reports,
)
from blocktally.jobs.registry import RegistryStore
from blocktally.plans.reports.counts import daily_counts
from blocktally.plans.reports.custom import SqlReport, run_statement
from blocktally.sinks import Outbox
from blocktally.sources import Folder, alias_table
from blocktally.specs import get_specification
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.failures import stopped_before_commit
from tests.tables import (
    END,
    NOON,
    add_file,
    make_deliveries,
    delivery,
    make_df,
    write_tables,
)

KEY = "0x" + "a" * 96


def notice(line_id, delivery_id, inserted_at):
    """Build a synthetic delivery feed row."""
    fields = {
        "delivery_id": delivery_id,
        "builder_pubkey": KEY,
        "inserted_at": f"{inserted_at:%FT%TZ}",
    }
    return (line_id, END, json.dumps(fields))


def cells_of(message):
    return [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in message.split("\n")[4:-1]
    ]


@pytest.mark.parametrize(
    "now, expected",
    [
        (END, date(2024, 1, 21)),
        (END - MICROSECOND, date(2024, 1, 20)),
        (datetime(2022, 10, 20, 8), date(2022, 10, 20)),
        (datetime(2022, 10, 20, 7, 59), None),
    ],
)
def test_due_date(now, expected):
    assert latest_due_date(now) == expected


def test_failed_report_does_not_block_others_and_is_retried_on_next_run(
    spark, tmp_path
):
    add_file(tmp_path, "deliveries", make_deliveries({"a": 11}))
    add_file(tmp_path, "builders", [("a", "alpha-1")])
    source_without_aliases = Folder(spark, tmp_path)
    outbox = Outbox(spark, tmp_path / "outbox")
    with pytest.raises(ExceptionGroup, match="Could not publish org_share"):
        publish_due_reports(source_without_aliases, outbox, END + HOUR)
    first_run_files = outbox.read().inputFiles()

    source = source_without_aliases.with_aliases({"alpha-1": "alpha"})
    assert publish_due_reports(source, outbox, END + 2 * HOUR) == ["org_share"]
    assert publish_due_reports(source, outbox, END + 3 * HOUR) == []
    assert set(first_run_files) < set(outbox.read().inputFiles())
    assert_rows(
        outbox.read().select("report", "report_date", "window_rows"),
        [("builder_leaderboard", END.date(), 11), ("org_share", END.date(), 11)],
    )


def test_sql_report_preserves_query_order_and_column_names(spark, tmp_path):
    rows = make_deliveries({"a": 1, "b": 3, "c": 2}, END) + make_deliveries(
        {"a": 5}, END + MICROSECOND
    )
    statement = """
        SELECT concat('{', builder_pubkey, '}') AS key, count(*) FROM deliveries
        WHERE inserted_at BETWEEN :window_start AND :window_end
        GROUP BY 1 ORDER BY 2 DESC; -- busiest first
    """
    source = Folder(spark, write_tables(tmp_path, deliveries=rows))
    outbox = Outbox(spark, tmp_path / "outbox")
    publish_reports(
        source, outbox, END, [SqlReport("mine", "My report", statement, True)]
    )
    expected_lines = [
        "My report",
        "```+---+-----+----------+",
        "|   | key | count(1) |",
        "+---+-----+----------+",
        "| 0 | {b} |    3     |",
        "| 1 | {c} |    2     |",
        "| 2 | {a} |    1     |",
        "+---+-----+----------+```",
    ]
    assert_rows(
        outbox.read(), [("mine", END.date(), END, None, 1, "\n".join(expected_lines))]
    )
    assert not spark.catalog.tableExists("deliveries")


def test_example_sql_report_matches_duckdb(spark, sample_dir):
    bounds = f"TIMESTAMPTZ '{END - DAY}Z' AND TIMESTAMPTZ '{END}Z'"
    statement = queries.TOP_EARNERS_SQL.replace(":window_start AND :window_end", bounds)
    rows = collect_rows(run_sql(statement, sample_dir))
    expected = [[str(cell).strip() for cell in row] for row in rows]
    lines = (
        queries.custom_sql_report(spark, sample_dir).first().message.split("\n")[4:-1]
    )
    assert len(lines) == 10
    assert [
        [cell.strip() for cell in line.split("|")[2:-1]] for line in lines
    ] == expected


def test_sql_report_rejects_non_query_statements(spark):
    for tables in ({"deliveries": spark.range(1)}, {}):
        with pytest.raises(ParseException):
            run_statement(spark, "DROP TABLE deliveries", tables)


def test_long_sql_report_is_paginated_without_truncation(spark, tmp_path):
    report = SqlReport(
        "long", "Long", "SELECT id FROM range(0, 2500, 1, 7) ORDER BY id DESC"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    outbox = Outbox(session, tmp_path / "outbox")
    publish_reports(Folder(session, tmp_path), outbox, END, [report])
    pages = [row.message for row in outbox.read().orderBy("page").collect()]
    assert [page.split("\n")[0] for page in pages] == [
        f"Long ({n} of 3)" for n in (1, 2, 3)
    ]
    assert sum(map(cells_of, pages), []) == [
        [str(n), str(2499 - n)] for n in range(2500)
    ]


def test_manual_run_does_not_suppress_or_overwrite_scheduled_report(spark, tmp_path):
    source = Folder(
        spark, write_tables(tmp_path, deliveries=[delivery("a", END - HOUR)])
    )
    outbox = Outbox(spark, tmp_path / "outbox")
    assert publish_reports(source, outbox, END - 7 * HOUR) == list(REPORTS)
    assert publish_due_reports(source, outbox, END + HOUR) == list(REPORTS)
    assert publish_reports(source, outbox, END + 2 * HOUR) == []
    assert_rows(outbox.read().select("window_end", "window_rows"), [(END, 1)] * 2)


def test_scheduled_sql_reports_match_duckdb(spark, sample_dir, caplog):
    published = collect_rows(queries.scheduled_sql_reports(spark, sample_dir))
    messages = {
        (report, end): text for report, day, end, text in published if day == end.date()
    }
    assert len(published) == len(messages) == 12
    assert caplog.text.count("Could not publish broken") == 4
    for end in (END - 8 * DAY, END, END + 17 * HOUR):
        window = f"BETWEEN TIMESTAMPTZ '{end - DAY}Z' AND TIMESTAMPTZ '{end}Z'"
        statements = {
            "hourly_blocks": f"""
                SELECT hour(make_timestamp(epoch_us(inserted_at))), count(*) FROM deliveries
                WHERE inserted_at {window} GROUP BY 1 ORDER BY 1
            """,
            "measured_revenue": f"""
                SELECT count(*), coalesce(sum(revenue)::TEXT, '') FROM block_profits
                WHERE measured_at {window}
            """,
        }
        for report, statement in statements.items():
            rows = enumerate(collect_rows(run_sql(statement, sample_dir)))
            assert cells_of(messages[report, end]) == [
                list(map(str, (n, *row))) for n, row in rows
            ]
    for report, _, text in collect_rows(
        run_sql(get_specification(queries.daily_stats_run), sample_dir)
    ):
        assert messages[report, END] == text


def test_labelling_rerun_overwrites_entire_table(spark, tmp_path):
    registry = make_df(spark, "builders", [("a", "Z"), ("a", "A")]), alias_table(
        spark, {}
    )
    for rows in ([(1, "a", NOON)], [(2, "a", END)] * 2):
        table = publish_labelled_deliveries(
            make_df(spark, "deliveries", rows), *registry, tmp_path
        )
    assert_rows(table.read(), [(2, "a", END, END.date(), "A", 2)])


def test_feed_ingestion_is_exactly_once_across_failures_and_overlapping_batches(
    spark, tmp_path
):
    lines = [notice(1, 10, NOON), (2, END, "made-up junk"), notice(3, 10, NOON)]
    store = FeedStore(spark, tmp_path)
    with stopped_before_commit(store.quarantine):
        store.ingest(make_df(spark, "delivery_feed", lines[:2]))
    store.ingest(make_df(spark, "delivery_feed", lines))
    assert_rows(store.notices.read(), [(n, 10, KEY, NOON, NOON.date()) for n in (1, 3)])
    assert_rows(store.quarantine.read(), [(2, "made-up junk", "malformed")])


def test_repeated_feed_merge_only_marks_upserted_rows_confirmed(spark, tmp_path):
    deliveries = make_df(
        spark, "deliveries", [(1, None, NOON, NOON, 77), (2, "b", NOON, NOON, 78)]
    )
    lines = [notice(2, 1, END), notice(1, 1, NOON), notice(3, 3, NOON)]
    feed = make_df(spark, "delivery_feed", lines)
    merged_rows = [
        (1, KEY, END, NOON, 77),
        (2, "b", NOON, NOON, 78),
        (3, KEY, NOON, END, None),
    ]
    for outcomes in (
        ["updated", "kept", "inserted"],
        ["confirmed", "kept", "confirmed"],
    ):
        deliveries = merge_feed(deliveries, feed, tmp_path).read()
        expected = [(*row, outcome) for row, outcome in zip(merged_rows, outcomes)]
        assert_rows(deliveries.drop("num_tx", "gas_used", "extra_data"), expected)


def test_interrupted_load_resumes_from_last_commit(spark, tmp_path):
    early_row = delivery("a", NOON)
    late_row = delivery("b", NOON, arrived_at=END)
    deliveries = make_df(spark, "deliveries", [early_row, early_row, late_row])
    load = DeliveryLoad(spark, tmp_path)
    assert load.run(deliveries, arrived_before=END)
    with stopped_before_commit(load.table):
        load.run(deliveries)
    resumed_load = DeliveryLoad(spark, tmp_path)
    assert resumed_load.run(deliveries) and not resumed_load.run(deliveries)
    assert_rows(
        resumed_load.summary(),
        [(1, NOON.date(), 1, 1, NOON), (2, NOON.date(), 1, 1, END)],
    )


def test_no_data_loss_with_watermark_ties_future_arrivals_and_compaction(
    spark, tmp_path
):
    first_row = delivery("a", NOON)
    future_row = delivery("b", NOON, arrived_at=datetime(2099, 1, 1))
    batches = [
        [first_row, future_row],
        [delivery("c", NOON), first_row],
        [delivery("a", NOON, END)],
    ]
    load = DeliveryLoad(spark, tmp_path / "a")
    refresh = DailyCountsRefresh(spark, tmp_path / "b")
    for rows in accumulate(batches):
        deliveries = make_df(spark, "deliveries", rows)
        for job in (load, refresh):
            assert job.run(deliveries) and not job.run(deliveries)
            job.table.compact()
    assert_rows(load.summary().select("load_no", "n_rows"), [(1, 2), (2, 1), (3, 1)])
    recomputed_df = daily_counts(deliveries).drop("blocks")
    assert_rows(refresh.table.read().drop("report_date"), collect_rows(recomputed_df))


def test_load_rejects_future_cutoff(spark, tmp_path):
    with pytest.raises(ValueError, match="in the future"):
        DeliveryLoad(spark, tmp_path).run(
            make_df(spark, "deliveries", []), datetime.now(UTC) + DAY
        )


def test_retried_refresh_does_not_double_count_or_rewrite_other_partitions(
    spark, tmp_path
):
    rows = [
        delivery("a", NOON - DAY),
        delivery("a", NOON),
        delivery("a", NOON, arrived_at=END),
    ]
    deliveries = make_df(spark, "deliveries", rows)
    refresh = DailyCountsRefresh(spark, tmp_path)
    refresh.run(deliveries, arrived_before=END)
    with stopped_before_commit(refresh.table):
        refresh.run(deliveries)
    assert refresh.run(deliveries) and not refresh.run(deliveries)
    expected = [(END - DAY, "a", 1, 1, "kept"), (END, "a", 1, 2, "updated")]
    assert_rows(refresh.changes_since(1), expected)
    (shared_file,) = set(refresh.table.read(1).inputFiles()) & set(
        refresh.table.read().inputFiles()
    )
    assert "report_date=2024-01-20" in shared_file


def test_registry_merge_is_idempotent(spark, tmp_path):
    builders = make_df(
        spark, "builders", [("a", "A"), ("b", "B"), ("c", "C"), ("c", "C")]
    )
    changes = [(2, "a", "upsert", "old", NOON), (1, "a", "upsert", None, END)]
    changes += [(3, "b", "delete", None, END), (4, "c", "rename", "D", END)]
    store = RegistryStore(spark, tmp_path)
    for _ in range(2):
        store.merge(builders, make_df(spark, "builder_changes", changes * 2))
        builders = store.registry.read()
        assert_rows(builders, [("a", None, END), ("c", "C", None)])
        assert_rows(store.quarantine.read(), [(*changes[-1], "bad_type")])
