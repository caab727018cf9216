"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from blocktally.operators import joins
from blocktally.session import create_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

# Results must not depend on the time zone, so test in one that is far from UTC and observes DST.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-XX:+UseParallelGC -Duser.timezone={TIME_ZONE} -Dderby.system.home={temp_dir}"
    )
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that uses the large-table code paths: shuffle joins and hot key salting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session", autouse=True)
def keys_are_hot_from_four_rows():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 3)
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), n_files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
