"""SparkSession setup with recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Move logs compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Similarly, 1 MB of shuffled spans expands to over 500,000 moves.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A refresh runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The lake has one directory per run. In local mode, listing them on the driver is faster than
# launching tasks for parallel partition discovery.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("dyadlake")
    if master:
        builder = builder.master(master)
        if master.partition("[")[0] == "local":
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
