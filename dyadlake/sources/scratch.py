"""Scratch storage shared by all executors, for intermediate tables and temporary lakes."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dyadlake.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# One entry per active `releasing_tables` block: its session and the paths materialized within it.
_scratch_scopes: list[tuple[SparkSession, list[str]]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="dyadlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size
    statistics. If `partition` is set, the table is partitioned by that column, which comes last.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition)
    for session, table_paths in _scratch_scopes:
        if session is spark:
            table_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote for `spark` inside the block.

    Results must be written or collected inside the block, since they may read from those tables.
    """
    scope = (spark, [])
    _scratch_scopes.append(scope)
    try:
        yield
    finally:
        _scratch_scopes[:] = [other for other in _scratch_scopes if other is not scope]
        for path in scope[1]:
            file_system, hadoop_path = folders.resolve(spark, path)
            file_system.delete(hadoop_path, True)
