import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from modelyard.plans.folders import Folder
from modelyard.plans.sizing import create_local_dataframe
from modelyard.session import build_session
from tests.awkward import write_edge_case_tables
from tests.settings import MANY_PARTITIONS, changed_settings


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        help="the folder below TEST_DATA_DIR on which to test the ready-made jobs",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        # The tests run many short jobs, so the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Results must not depend on the session time zone, so use one that is far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_tables(request, default_scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / (request.config.getoption("--scale", None) or default_scale)
    )


@pytest.fixture(scope="session")
def small_data(request):
    return sample_tables(request, "sf0.001")


@pytest.fixture(scope="session")
def data(request):
    """Return the path to a sample dataset large enough for model training."""
    return sample_tables(request, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return str(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    """Force the non-broadcast joins and parameter routing used for large tables."""
    monkeypatch.setattr("modelyard.plans.sizing.BROADCAST_BYTES", -1)


@pytest.fixture
def many_partitions(spark):
    with changed_settings(spark, MANY_PARTITIONS):
        yield
