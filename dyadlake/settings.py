"""Size thresholds and settings that select execution plans without affecting results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.dyadlake.maxGroupRows"
MAX_TASK_ROWS = "spark.dyadlake.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.dyadlake.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.dyadlake.maxBroadcastBytes"
MAX_BATCH_BYTES = "spark.dyadlake.maxBatchBytes"
MAX_LISTED_RUNS = "spark.dyadlake.maxListedRuns"

# Maps (session, config key) to (original value, reference count of active overrides).
_overridden: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_lock = Lock()


def max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for one group (e.g. a match or a run's calls) in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the average number of log rows a task may sort and scan across all its groups."""
    return int(spark.conf.get(MAX_TASK_ROWS, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for a narrow table that is broadcast or held in one process's memory."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes, regardless of row count."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(128 * 2**20)))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which bounds reprocessing on restart."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(256 * 2**30)))


def max_listed_runs(spark: SparkSession) -> int:
    """Return how many per-run paths or row counts the driver may hold for one read or write."""
    return int(spark.conf.get(MAX_LISTED_RUNS, "100000"))


def require_positive(**sizes: int) -> None:
    """Fail fast with a ValueError if any size is less than 1."""
    for name, size in sizes.items():
        if size < 1:
            raise ValueError(f"{name} must be positive, got {size}")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration with `settings`.

    Overrides are reference-counted, so concurrent jobs may enter and exit in any order. The last
    context to exit restores the original value.
    """
    with _lock:
        for name, value in settings.items():
            original, ref_count = _overridden.get((spark, name)) or (
                spark.conf.get(name),
                0,
            )
            spark.conf.set(name, value)
            _overridden[spark, name] = original, ref_count + 1
    try:
        yield
    finally:
        with _lock:
            for name in settings:
                original, ref_count = _overridden.pop((spark, name))
                if ref_count > 1:
                    _overridden[spark, name] = original, ref_count - 1
                else:
                    spark.conf.set(name, original)
