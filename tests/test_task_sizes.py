"""Row-level sort and aggregation jobs scale by task count, not task size, as input grows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from blocktally import workspace
from blocktally.catalogue import discover_queries
from blocktally.jobs.incremental import DailyCountsRefresh, DeliveryLoad
from blocktally.sources import Folder
from blocktally.sources.schemas import SCHEMAS
from tests.comparison import assert_rows
from tests.tables import END, NOON, add_file, delivery, make_df

N_FILES = 7
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def coarse_spark(spark):
    """Return a session with minimal parallelism and a 16 MB open cost per file."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def get_max_stage_tasks(spark, action):
    """Return the maximum task count of any stage that `action` runs, across all threads."""
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job():
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup())

    first_job_id = run_marker_job() + 1
    action()
    stage_ids = [
        x
        for job_id in range(first_job_id, run_marker_job())
        for x in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.mark.parametrize(
    "name",
    [
        "labelled_deliveries",
        "source_profile",
        "deliveries_incremental_load",
        "stream_threshold_alerts",
        "stream_profit_match",
    ],
)
def test_query_reads_at_most_16_mb_of_deliveries_per_task(coarse_spark, tmp_path, name):
    for table in SCHEMAS.keys() - {"deliveries"}:
        add_file(tmp_path, table, [])
    for block_number in range(N_FILES):
        add_file(tmp_path, "deliveries", [delivery("key", block_number=block_number)])
    query = discover_queries()[name]
    assert (
        get_max_stage_tasks(
            coarse_spark, lambda: query(coarse_spark, str(tmp_path)).collect()
        )
        >= N_FILES
    )


@pytest.mark.parametrize("kind", [DeliveryLoad, DailyCountsRefresh])
def test_rows_with_same_arrival_time_are_split_across_tasks(
    coarse_spark, tmp_path, monkeypatch, kind
):
    for _ in range(N_FILES):
        add_file(tmp_path, "deliveries", [delivery("key", arrived_at=END)])
    job = kind(coarse_spark, tmp_path / "stored")
    stored_dfs = []
    monkeypatch.setattr(
        job, "_store", lambda arrivals, seen, **progress: stored_dfs.append(arrivals)
    )
    job.run(Folder(coarse_spark, tmp_path).table("deliveries"))
    (arrivals_df,) = stored_dfs
    partition_counts_df = (
        arrivals_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert_rows(partition_counts_df.select("count"), [(1,)] * N_FILES)


def test_load_summary_reads_at_most_16_mb_per_task(coarse_spark, tmp_path):
    timestamps = [NOON - timedelta(days=days) for days in range(N_FILES)]
    rows = [
        delivery(key, ts, END) for ts in timestamps for key in ("a", "a", "b", None)
    ]
    job = DeliveryLoad(coarse_spark, tmp_path)
    job.run(make_df(coarse_spark, "deliveries", rows))
    expected = [(1, ts.date(), 4, 2, END) for ts in timestamps]
    assert (
        get_max_stage_tasks(coarse_spark, lambda: assert_rows(job.summary(), expected))
        >= N_FILES
    )


@pytest.mark.parametrize(
    "n_rows, n_partitions", [(1, 1), (1 << 27, 256), (1 << 30, 2048)]
)
def test_shuffle_partitions_scale_with_input_size(coarse_spark, n_rows, n_partitions):
    df = coarse_spark.range(n_rows)
    sql_conf = coarse_spark._jsparkSession.sessionState().conf()
    with workspace.small_tasks(df):
        assert sql_conf.numShufflePartitions() == n_partitions
    assert sql_conf.numShufflePartitions() == 1


def test_small_tasks_keeps_smaller_partition_size_and_restores_conf(coarse_spark):
    coarse_spark.conf.set(SPLIT_SIZE, "1m")
    original_conf = coarse_spark.conf.getAll
    with workspace.small_tasks(coarse_spark.range(1)):
        sizes = [int(coarse_spark.conf.get(key)) for key in (SPLIT_SIZE, ADVISORY_SIZE)]
    assert sizes == [1 << 20, 16 << 20]
    assert coarse_spark.conf.getAll == original_conf
