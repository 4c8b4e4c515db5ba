"""Shared fixtures for the Spark session, data directories and configuration."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelkin import settings
from reelkin.session import build_session
from reelkin.sources.files import create_small_dataframe
from tests import awkward

# Parallel GC and C1-only JIT compilation reduce startup time for thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -Xms2g -Xmn1g -XX:+UseTransparentHugePages "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
)

# These limits force a few dozen rows through the large-scale code paths: salting, tiling, bucketing and no broadcasts.
STRESS_CONF = {
    settings.ROWS_PER_TASK.key: 20,
    settings.BROADCAST_BYTES.key: 0,
    settings.BLOCK_SIZE.key: 3,
    settings.INLINE_TOKENS.key: 2,
    settings.RARE_TOKEN_THRESHOLD.key: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    "spark.sql.session.timeZone": "America/New_York",
}


def get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    with build_session("tests", "local[4,2]", local_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a full set of small tables with hot keys, duplicates, nulls and malformed text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_tables().items():
        awkward.write_part(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override the session configuration for one test, then restore it."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def strained(configure: Callable[[dict], None]) -> None:
    configure(STRESS_CONF)


@pytest.fixture(params=["default", "strained"])
def any_limits(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    configure(STRESS_CONF if request.param == "strained" else {})


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)
