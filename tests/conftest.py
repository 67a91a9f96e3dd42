import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coursemill.operators.skew import MAX_GROUP_ROWS_SETTING
from coursemill.session import build_session, temporary_settings
from coursemill.sources.buckets import MIN_BUCKET_BYTES_SETTING
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

# Force large-scale plans on small inputs: disable automatic broadcasts and lower the skew and bucketing thresholds.
LARGE_SCALE_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "6",
    MIN_BUCKET_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Many tests run the same plans, so cache generated code and share it with the streaming sessions.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST that is neither UTC nor the platform's, to expose any dependence on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)
