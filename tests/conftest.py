import os
from pathlib import Path

import pytest

from dyadlake.lake import Lake
from dyadlake.session import get_session
from tests.odd_logs import make_edge_case_tables
from tests.support import TIGHT_LIMITS, session_settings, write_tables

# The suite runs many short queries, so favour fast JIT compilation over peak performance.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)

# The event log is kept for its task metrics; these events would fill it with query plans.
LARGE_LISTENER_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
    for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(LARGE_LISTENER_EVENTS),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a sample dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small edge-case tables, as lists of dicts keyed by table name."""
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def tight_limits(spark):
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["sample", "odd_and_split"])
def any_dir(request):
    """Parametrize over sample data with default limits and edge-case data with tight limits."""
    if request.param == "sample":
        return request.getfixturevalue("medium_dir")
    request.getfixturevalue("tight_limits")
    return request.getfixturevalue("odd_dir")
