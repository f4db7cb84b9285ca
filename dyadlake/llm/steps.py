"""Materialize the steps of a long job as tables in the shared checkpoint directory."""

import ctypes
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

from dyadlake.settings import session_settings
from dyadlake.sources.scratch import materialize

STEP_SETTINGS = {
    # Let AQE split skewed partitions in joins between materialized tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete shuffle files once the table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text rows are large, and both the executor and its Python worker hold each batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _release_freed_memory() -> None:
    """Release memory retained by Python's allocators after model fitting so the JVM can use it.

    `malloc_trim` is only available in glibc.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def store(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` to a table that survives executor loss, and read it back."""
    _release_freed_memory()
    with session_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows)
