"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from blocktally.cli import main
from blocktally.sinks import Outbox
from tests.comparison import assert_rows
from tests.tables import END, make_deliveries, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        deliveries=make_deliveries({"a": 11, "b": 1}),
        builders=[("a", "alpha-1")],
        block_profits=[(1,), (2,)],
        delivery_feed=[(1, END, "a line made up for this test")],
    )


def test_daily_reads_aliases_from_file(spark, folder, tmp_path):
    aliases_path = tmp_path / "aliases.json"
    outbox_path = str(tmp_path / "outbox")
    aliases_path.write_text(json.dumps({"alpha-1": "alpha"}))
    source_args = ["--folder", folder, "--aliases", str(aliases_path)]
    main(
        [*source_args, "daily", "--output", outbox_path, "--as-of", "2024-01-21T08:00"],
        spark,
    )
    messages = dict(
        Outbox(spark, outbox_path).read().select("report", "message").collect()
    )
    assert "| 0 | alpha |   11   | 91.7% |" in messages["org_share"]
    assert "alpha-1" in messages["builder_leaderboard"]


@pytest.mark.parametrize(
    "command, table, column, expected",
    [
        ("backfill --latest-only", "", "window_rows", [12, 12]),
        ("label", "", "org", ["alpha-1"] * 11 + [None]),
        ("ingest-feed", "quarantine", "status", ["malformed"]),
        ("merge-feed", "", "outcome", ["kept"] * 12),
        ("merge-registry", "registry", "description", ["alpha-1"]),
        ("load", "", "load_no", [1] * 12),
        ("refresh-counts --arrived-before 2024-01-21", "", "n_rows", [11, 1]),
        ("stream alerts", "alerts", "builder_pubkey", ["a"]),
    ],
)
def test_jobs_write_to_output_path(
    spark, folder, tmp_path, command, table, column, expected
):
    main(["--folder", folder, *command.split(), "--output", str(tmp_path)], spark)
    assert_rows(
        spark.read.parquet(str(tmp_path / table)).select(column), list(zip(expected))
    )


def test_due_publishes_configured_reports_once(spark, folder, tmp_path, capsys):
    reports_path = tmp_path / "reports.json"
    outbox_path = str(tmp_path / "outbox")
    report = {
        "name": "size",
        "title": "Size",
        "statement": "SELECT count(*) AS n FROM deliveries",
    }
    reports_path.write_text(json.dumps([report]))
    command = (
        f"due --output {outbox_path} --reports {reports_path} --as-of 2024-01-21T08:05"
    )
    for published in ("builder_leaderboard, org_share, size", "nothing"):
        main(["--folder", folder, *command.split()], spark)
        assert capsys.readouterr().out == f"Published: {published}\n"
    assert (
        "| 0 | 12 |"
        in Outbox(spark, outbox_path).read().filter("report = 'size'").first().message
    )


def test_check_prints_both_counts(spark, folder, capsys):
    main(["--folder", folder, "check"], spark)
    assert {"|get_count|2|", "|get_one|2|"} <= set(
        capsys.readouterr().out.replace(" ", "").split()
    )


def test_queries_are_listed_and_saved_by_name(spark, folder, tmp_path, capsys):
    main(["list"])
    assert "count_by_key" in capsys.readouterr().out
    main(
        [
            "--folder",
            folder,
            "query",
            "count_by_key",
            "--save",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [("a", 11), ("b", 1)])


def test_query_respects_as_of_option(spark, folder, capsys):
    main(
        ["--folder", folder, "query", "builder_leaderboard", "--as-of", "2024-01-19"],
        spark,
    )
    assert "|others|NULL|others|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("check", "needs --folder, --catalog or --database"),
        ("--catalog relay query org_share", "needs --folder"),
        ("--folder tables query daily_counts --as-of 2024-01-19", "takes no --as-of"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
