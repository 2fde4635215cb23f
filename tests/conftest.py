"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import generate_edge_case_tables, write_tables
from yieldmill.plans.skew import HOT_ROWS_SETTING
from yieldmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Set maxFailures to 2 so that a failed task is retried, as it would be on a cluster.
    session = build_session("tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = spark.conf.getAll
    overridden_keys = set()

    def apply_settings(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        if key in original_settings:
            spark.conf.set(key, original_settings[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force the large-table code paths by disabling automatic broadcast joins and lowering the hot key threshold.

    Also use a time zone with daylight saving time, which must not affect any result.
    """
    configure(
        {
            HOT_ROWS_SETTING: "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(params=["small", "as if large"])
def at_either_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
