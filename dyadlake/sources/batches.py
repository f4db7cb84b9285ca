"""Tables stored as numbered batches: `<table>/batch=<n>/[<partition>=<value>/]part-*`.

Each batch is written by one Spark job and becomes visible only once it has a `_SUCCESS` marker.
Readers therefore never see a partial batch, and a restarted job simply rewrites the same batch ID.
Files are never modified or deleted: obsolete directories are moved to `retired/` next to the table,
where they can still be inspected. Concurrent writers must go through `drafts`.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dyadlake.operators.sinks import Sink, Source
from dyadlake.operators.skew import join_runs, of_runs, make_run_filter
from dyadlake.schemas import column_types, conform_to_schema, empty_dataframe
from dyadlake.settings import max_listed_runs
from dyadlake.sources import folders, local_parquet
from dyadlake.sources.scratch import materialize

BATCH_COLUMN = "batch"
RETIRED = "retired"

# The driver checks explicit paths sequentially, whereas tasks list a batch in bulk. Above FEW_RUNS,
# explicit paths are used only if the requested runs are a small fraction of their batches.
FEW_RUNS = 50
SMALL_SHARE = 0.1

# Maximum capacity of Spark's frequent-items sketch. Counts are exact up to this many items.
_MAX_TRACKED = 1_000_000
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Characters that Spark percent-encodes in partition directory names, and its placeholder for ''.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_dir_name(column: str, value: object) -> str:
    name = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        or _HIVE_DEFAULT_PARTITION
    )
    return f"{column}={name}"


@dataclass(frozen=True)
class BatchTable:
    """A table stored as numbered batches, each optionally partitioned by the `partition` column.

    If `skip_damaged` is set, reads ignore corrupt files instead of failing.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    partition: str | None = None
    skip_damaged: bool = False

    def folder(self, batch_id: int, value: object = None) -> str:
        """Return the directory of a batch, or of its partition for `value`."""
        if value is None:
            return f"{self.path}/{BATCH_COLUMN}={batch_id}"
        return f"{self.folder(batch_id)}/{_partition_dir_name(self.partition, value)}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Unlike `batches`, this needs no file listing."""
        return folders.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def batches(self, up_to: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, or [] if the table does not exist."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS"
        )
        batch_ids = (
            int(marker.rpartition("=")[2].partition("/")[0]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if up_to is None or batch_id <= up_to
        )

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, starting at 1."""
        return max(self.batches(), default=0) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` as a batch, first retiring any output left by an incomplete attempt.

        If the table is partitioned by run, rows must be sorted by run within each task.
        """
        df = conform_to_schema(df, self.schema)
        if self.has_sink():
            self.write_through(batch_id, lambda sink: sink(df))
        else:
            self.retire(batch_id)
            self.extend(batch_id, df)

    def has_sink(self) -> bool:
        """Return whether tasks write the table's files directly; see `local_parquet`."""
        has_small_files = (self.format, self.partition) == ("parquet", "run_id")
        return (
            has_small_files and folders.to_local_path(self.spark, self.path) is not None
        )

    def write_through(
        self, batch_id: int, plan: Callable[[Sink], DataFrame]
    ) -> DataFrame:
        """Write the rows that `plan` passes to the table's sink. Return `n_rows` per `run_id`."""
        self.retire(batch_id)
        path = folders.to_local_path(self.spark, self.folder(batch_id))
        get_dir_name = partial(_partition_dir_name, "run_id")
        with local_parquet.folder_sink(
            self.spark, path, "run_id", get_dir_name
        ) as sink:
            counts = materialize(
                plan(sink).groupBy("run_id").agg(F.sum("n_rows").alias("n_rows"))
            )
        folders.touch(self.spark, f"{self.folder(batch_id)}/_SUCCESS")
        return counts

    def write_counted(self, batch_id: int, df: DataFrame, n_runs: int) -> DataFrame:
        """Write a batch containing at most `n_runs` runs and return `n_rows` per `run_id`.

        Rows are counted during the write. Without a sink, the counts reach the driver as observed
        metrics. If there are too many runs for that, they are computed from the written files.
        """
        if self.has_sink():
            return self.write_through(
                batch_id, lambda sink: sink(conform_to_schema(df, self.schema))
            )
        if n_runs > min(max_listed_runs(self.spark), _MAX_TRACKED):
            self.write(batch_id, df)
            return (
                self.read([batch_id])
                .groupBy("run_id")
                .agg(F.count("*").alias("n_rows"))
            )
        observation = Observation()
        capacity = max(n_runs, 1)
        counts = F.expr(
            f"to_json(approx_top_k(run_id, {capacity}, {capacity})) AS counts"
        )
        self.write(batch_id, df.observe(observation, counts))
        observed = pa.table({"counts": [observation.get.get("counts") or "[]"]})
        parsed = F.from_json("counts", "ARRAY<STRUCT<item: STRING, count: BIGINT>>")
        run_counts = self.spark.createDataFrame(observed).select(F.inline(parsed))
        return run_counts.toDF("run_id", "n_rows")

    def extend(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` as is to an uncommitted batch. Missing columns are read back as null."""
        writer = df.write.options(**_WRITE_OPTIONS, **self.options)
        writer.save(
            self.folder(batch_id), self.format, "append", partitionBy=self.partition
        )

    def retire(self, batch_id: int, value: object = None) -> None:
        """Move a batch, or one of its partitions, to `retired/` if it exists."""
        folder = self.folder(batch_id, value)
        parent = self.path.rpartition("/")[0]
        name = folder.removeprefix(f"{parent}/").replace("/", "-")
        folders.move_if_present(
            self.spark, folder, f"{parent}/{RETIRED}/{name}-{uuid.uuid4().hex}"
        )

    @property
    def options(self) -> dict[str, str]:
        """Format-specific reader and writer options."""
        return _JSON_OPTIONS if self.format == "json" else {}

    def read(self, batches: Collection[int] | None = None) -> DataFrame:
        """Read the given committed `batches` (all by default), adding a `batch` column."""
        batch_ids = self.batches() if batches is None else batches
        return self.read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given batch or partition directories, adding a `batch` column."""
        schema = f"{self.schema}, {BATCH_COLUMN} BIGINT"
        if not paths:
            return empty_dataframe(self.spark, schema)
        partitioned_by_run = self.partition == "run_id"
        session = (
            folders.create_small_file_session(self.spark)
            if partitioned_by_run
            else self.spark
        )
        reader = session.read.options(
            basePath=self.path, ignoreCorruptFiles=self.skip_damaged
        )
        with folders.limit_listing_parallelism(session):
            df = reader.load(
                paths, self.format, schema, **_READ_OPTIONS, **self.options
            )
        df = df.selectExpr(*column_types(schema))
        if not partitioned_by_run:
            return df
        # Rebind to the original session: a union inherits the session of its left side.
        df = empty_dataframe(self.spark, schema).union(df)
        # Partition directory names do not distinguish an empty ID from null.
        return df.withColumn("run_id", F.expr("coalesce(run_id, '')"))

    def has_source(self) -> bool:
        """Return whether tasks can list and read the files directly; see `local_parquet`."""
        return self.has_sink() and not self.skip_damaged

    def source(self, run_metadata: DataFrame, n_tasks: int) -> Source:
        """Create a source that reads each (`run_id`, `batch`) in `run_metadata` using `n_tasks`."""
        table_path = folders.to_local_path(self.spark, self.path)

        def get_partition_path(run_id: str, batch: int) -> str:
            return f"{table_path}/{BATCH_COLUMN}={batch}/{_partition_dir_name('run_id', run_id)}"

        n_listing_tasks = min(n_tasks, self.spark.sparkContext.defaultParallelism)
        partitions = run_metadata.selectExpr(
            "coalesce(run_id, '') AS run_id", BATCH_COLUMN
        )
        partitions = partitions.repartition(n_listing_tasks, "run_id").distinct()
        return local_parquet.make_partition_source(
            partitions, "run_id", get_partition_path, self.schema, n_tasks
        )


def make_run_reader(
    run_metadata: DataFrame, runs: DataFrame, partition_column: str = "run_id"
) -> Callable[[BatchTable], DataFrame]:
    """Return a function that reads `runs` from any table whose layout `run_metadata` describes.

    Other partitions are not listed unless many runs are requested from the same batches.
    """
    flagged = run_metadata.join(
        runs.selectExpr("run_id", "true AS asked"), "run_id", "left"
    )
    batch_counts = flagged.groupBy(BATCH_COLUMN).agg(
        F.count("asked").alias("n_asked"), F.count("*")
    )
    batch_counts = batch_counts.where("n_asked > 0").collect()
    batches = {
        batch_id: requested == total for batch_id, requested, total in batch_counts
    }
    full_batches = [
        batch_id for batch_id, all_requested in batches.items() if all_requested
    ]
    if len(full_batches) == len(batches):
        return lambda table: table.read(full_batches)
    n_requested, n_total = map(
        sum,
        zip(
            *(
                (requested, total)
                for _, requested, total in batch_counts
                if requested < total
            )
        ),
    )
    if partition_column == "run_id" and n_requested > max(
        FEW_RUNS, SMALL_SHARE * n_total
    ):
        run_batches = run_metadata.join(runs, "run_id", "left_semi").selectExpr(
            "run_id", f"{BATCH_COLUMN} AS home"
        )
        return partial(
            _read_with_partition_pruning,
            batches=batches,
            wanted=materialize(run_batches),
        )
    limit = max_listed_runs(run_metadata.sparkSession)
    partial_batch_runs = flagged.where(
        F.col("asked") & ~F.col(BATCH_COLUMN).isin(full_batches)
    )
    partitions = (
        partial_batch_runs.select(BATCH_COLUMN, partition_column)
        .distinct()
        .take(limit + 1)
    )
    if len(partitions) > limit:
        return lambda table: of_runs(table.read(batches), runs)

    def read_partitions(table: BatchTable) -> DataFrame:
        paths = (table.folder(*partition) for partition in partitions)
        existing_paths = (path for path in paths if folders.exists(table.spark, path))
        return table.read_folders([*map(table.folder, full_batches), *existing_paths])

    if partition_column == "run_id":
        return read_partitions
    filter_runs = make_run_filter(runs)
    return lambda table: filter_runs(read_partitions(table))


def _read_with_partition_pruning(
    table: BatchTable, batches: Collection[int], wanted: DataFrame
) -> DataFrame:
    """Read each run in `wanted` from its `home` batch, using dynamic partition pruning."""
    df = table.read(batches)
    return join_runs(df, wanted).where(f"{BATCH_COLUMN} = home").select(df.columns)
