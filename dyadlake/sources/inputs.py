"""Readers for the input tables, each a Parquet file or directory with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from dyadlake import schemas
from dyadlake.settings import max_batch_bytes

INPUT_SCHEMAS = {
    "strategy_registry": schemas.STRATEGY_REGISTRY,
    "run_requests": schemas.RUN_REQUESTS,
    "run_manifests": schemas.MANIFESTS,
    "match_rounds": schemas.ROUNDS,
    "llm_decisions": schemas.CALLS,
    "silver_attempts": schemas.SILVER_ATTEMPTS,
    "move_log": schemas.MOVES,
    "decision_lines": schemas.DECISION_LINES,
    "model_replies": schemas.REPLIES,
    "archive_files": schemas.ARCHIVE_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source with size-limited micro-batches."""
    # By default Spark skips files over a week older than the newest, which can drop copied files.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": max_batch_bytes(spark)}
    # The file source treats a plain path as a directory. A glob also matches a single file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(pattern)
    )
