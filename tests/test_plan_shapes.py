"""Check physical plans for the optimisations that keep the main queries fast on large tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from blocktally.catalogue import discover_queries
from blocktally.jobs.incremental import DeliveryLoad
from blocktally.jobs.labelling import label_deliveries
from blocktally.jobs.publishing import backfill
from blocktally.plans.estimates.sampling import draw_sample
from blocktally.sources import Folder
from tests.tables import END

PARTITION_PRUNING_PATTERN = re.compile(
    r"PartitionFilters: \[[^]]*insert_date#\d+ >= [^]]*insert_date#\d+ <= "
)


def get_final_plan(spark, name, data_dir, **options):
    return get_executed_operators(discover_queries()[name](spark, data_dir, **options))


def get_executed_operators(df):
    """Execute `df` and return the lines of its final plan. A reused exchange counts once."""
    df.collect()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        # An unindented line is the continuation of a string literal containing a newline.
        if skip_depth is None or 0 < depth < skip_depth:
            skip_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return lines


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "name, one_window",
    [
        ("builder_leaderboard", True),
        ("org_share", True),
        ("leaderboard_lookbacks", True),
        ("builder_shares", True),
        ("org_share_balanced", True),
        ("org_top_builders", True),
        ("daily_leaderboard", False),
        ("daily_org_share", False),
        ("hourly_leaderboard", False),
        ("rolling_week_org_share", False),
        ("report_message", False),
        ("leaderboard_movers", False),
        ("builder_share_anomalies", False),
    ],
)
def test_deliveries_are_scanned_once_with_column_pruning(
    verbose_spark, sample_dir, name, one_window
):
    plan = get_final_plan(verbose_spark, name, sample_dir)
    scans = [
        line for line in plan if "FileScan" in line and "deliveries.parquet" in line
    ]
    assert len(scans) == 1
    assert scans[0].endswith(
        "ReadSchema: struct<builder_pubkey:string,inserted_at:timestamp>"
    )
    if one_window:
        assert "GreaterThanOrEqual(inserted_at" in scans[0]
        assert "LessThanOrEqual(inserted_at" in scans[0]


def test_daily_rankings_apply_partial_limit_before_shuffle(verbose_spark, sample_dir):
    plan = get_final_plan(verbose_spark, "top_k", sample_dir)
    assert any("WindowGroupLimit" in line and line.endswith("Partial") for line in plan)


def get_downstream_shuffles(plan, table):
    """Return the shuffles and broadcast joins downstream of each scan of `table`, nearest first."""
    paths, stack = [], []
    for line in plan:
        depth = len(line) - len(line.lstrip(" :+-"))
        stack = [(level, parent) for level, parent in stack if level < depth] + [
            (depth, line)
        ]
        if "FileScan" in line and f"{table}.parquet" in line:
            operators = re.findall(r"Exchange hash|BroadcastHashJoin", str(stack))
            paths.append(
                ["shuffle" if "Exchange" in op else "lookup" for op in operators[::-1]]
            )
    return paths


@pytest.fixture(scope="module")
def partitioned_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    load = DeliveryLoad(spark, data_dir / "deliveries.parquet")
    load.run(Folder(spark, sample_dir).table("deliveries"))
    for table in ("builders", "aliases"):
        (data_dir / f"{table}.parquet").symlink_to(Path(sample_dir, f"{table}.parquet"))
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "builder_leaderboard",
        "org_share",
        "builder_shares",
        "org_share_balanced",
        "org_top_builders",
        "leaderboard_lookbacks",
        "trailing_window",
    ],
)
def test_time_window_prunes_date_partitions(verbose_spark, partitioned_dir, name):
    assert any(
        map(
            PARTITION_PRUNING_PATTERN.search,
            get_final_plan(verbose_spark, name, partitioned_dir),
        )
    )


def test_date_range_prunes_date_partitions(verbose_spark, partitioned_dir):
    date_range = {"first_day": END.date(), "last_day": END.date()}
    plans = [
        get_final_plan(verbose_spark, "daily_counts", partitioned_dir, **date_range)
    ]
    outbox = SimpleNamespace(
        publish=lambda df: plans.append(get_executed_operators(df))
    )
    backfill(Folder(verbose_spark, partitioned_dir), outbox, **date_range)
    assert [any(map(PARTITION_PRUNING_PATTERN.search, plan)) for plan in plans] == [
        True,
        True,
    ]


@pytest.mark.parametrize("name", ["daily_leaderboard", "hourly_leaderboard"])
def test_registry_is_filtered_to_top_builders_before_shuffle(
    verbose_spark, sample_dir, name
):
    paths = get_downstream_shuffles(
        get_final_plan(verbose_spark, name, sample_dir), "builders"
    )
    assert {path[0] for path in paths} == {"lookup"}


def test_labelling_shuffles_each_delivery_once(verbose_spark, sample_dir):
    tables = Folder(verbose_spark, sample_dir).tables(
        "deliveries", "builders", "aliases"
    )
    paths = get_downstream_shuffles(
        get_executed_operators(label_deliveries(*tables)), "deliveries"
    )
    assert [path.count("shuffle") for path in paths] == [1, 1]


def test_rows_are_sampled_before_shuffle(spark, sample_dir):
    plan = get_executed_operators(
        draw_sample(Folder(spark, sample_dir).table("deliveries"))
    )
    assert get_downstream_shuffles(plan, "deliveries") == [
        ["shuffle"],
        ["lookup", "shuffle"],
    ]
    assert all("xxhash64" in line for line in plan if "deliveries.parquet" in line)
