"""Arrow-based I/O for many small Parquet partitions on a local or mounted file system.

Without its native library, Hadoop spawns a `chmod` process for every local directory, data file and
checksum file. For a small run, this takes longer than writing the data. To avoid that, Spark
partitions and sorts the rows as usual, and each task writes them with Arrow's Parquet writer, using
page-level checksums.

On reads, Spark collects all partition paths on the driver, and its tasks block each other while
copying the Hadoop configuration for every file. Aggregation-only jobs therefore read with Arrow too.
"""

import os
import shutil
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dyadlake.operators.sinks import Batches, Sink, Source
from dyadlake.settings import session_settings
from dyadlake.sources.scratch import materialize

ROW_GROUP_BYTES = 64 * 2**20
SCAN_ROWS = 2**16

# Limit batches by row count, as Spark's Parquet reader does. With any lower byte limit, Spark
# recomputes the batch size after every row, which takes longer than the write itself.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


@contextmanager
def folder_sink(
    spark: SparkSession, path: str, column: str, name_of: Callable[[str], str]
) -> Iterator[Sink]:
    """Yield a sink that writes to the new directory `path`, partitioned by `column`.

    `name_of` maps a partition value to its directory name, and `column` is omitted from the files.
    Rows must be sorted by `column` within each task, and the job must run inside the context.

    The sink returns the partition value and `n_rows` of each file. Writes are idempotent: files are
    renamed into place once complete, and a retried task overwrites its own files.
    """
    temp_dir = f"{path}/_unfinished-{uuid.uuid4().hex}"

    def sink(
        df: DataFrame, transform: Callable[[Batches], Batches] = iter
    ) -> DataFrame:
        job_id = uuid.uuid4().hex

        def write_batches(batches: Batches) -> Batches:
            task = TaskContext.get()
            n_files = Counter()
            values = []
            counts = []
            temp_path = f"{temp_dir}/{task.taskAttemptId()}"
            for value, slices in groupby(
                _split_by_column(transform(batches), column), itemgetter(0)
            ):
                values.append(value)
                counts.append(_write_file(temp_path, (batch for _, batch in slices)))
                folder = f"{path}/{name_of(value)}"
                name = f"part-{task.partitionId():05d}-{job_id}.c{n_files[folder]:03d}.snappy.parquet"
                os.makedirs(folder, exist_ok=True)
                os.replace(temp_path, f"{folder}/{name}")
                n_files[folder] += 1
            if values:
                yield pa.record_batch({column: values, "n_rows": counts})

        return df.mapInArrow(write_batches, f"{column} STRING, n_rows BIGINT")

    os.makedirs(temp_dir)
    try:
        with session_settings(spark, _ARROW_BATCH_CONF):
            yield sink
    finally:
        shutil.rmtree(temp_dir, ignore_errors=True)


def _split_by_column(
    batches: Batches, column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (value, slice) for consecutive rows with the same `column` value. Null maps to ''."""
    for batch in batches:
        encoded = pc.run_end_encode(batch[column])
        data = batch.drop_columns(column)
        start = 0
        for value, end in zip(encoded.values.to_pylist(), encoded.run_ends.to_pylist()):
            yield value or "", data.slice(start, end - start)
            start = end


def _get_writer_options(schema: pa.Schema) -> dict[str, object]:
    """Return Parquet writer options that skip ineffective dictionaries and statistics.

    Numeric log columns are mostly increasing, so dictionary encoding is disabled for them. Flags
    and actions span all their values in nearly every file, so their statistics are omitted.
    """

    def exclude_types(*type_checks: Callable[[pa.DataType], bool]) -> list[str]:
        return [
            field.name
            for field in schema
            if not any(check(field.type) for check in type_checks)
        ]

    return {
        "use_dictionary": exclude_types(pa.types.is_integer, pa.types.is_floating),
        "write_statistics": exclude_types(pa.types.is_boolean, pa.types.is_dictionary),
        "write_batch_size": 2**13,
        "store_schema": False,
        "write_page_checksum": True,
    }


def _write_file(path: str, batches: Batches) -> int:
    """Write one or more batches, buffering at most one row group, and return the row count."""
    first = next(batches)
    row_group = [first]
    n_bytes = 0
    n_rows = len(first)
    with (
        pa.OSFile(path, "wb") as file,
        pa.BufferedOutputStream(file, 2**16) as sink,
        pq.ParquetWriter(
            sink, first.schema, **_get_writer_options(first.schema)
        ) as writer,
    ):
        for batch in batches:
            n_bytes += row_group[-1].nbytes
            if n_bytes >= ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group, n_bytes = [], 0
            row_group.append(batch)
            n_rows += len(batch)
        writer.write_table(pa.Table.from_batches(row_group))
    return n_rows


def make_partition_source(
    partitions: DataFrame,
    column: str,
    get_path: Callable[..., str],
    table_schema: str,
    n_tasks: int,
) -> Source:
    """Create a source that reads `partitions` from a table with schema `table_schema`.

    `get_path` maps each row of `partitions` to a directory, and that row supplies the value of
    `column`. Tasks list the directories eagerly. Files are then distributed individually across
    `n_tasks` tasks, so a large partition is read in parallel.
    """

    def list_files(batches: Batches) -> Batches:
        for batch in batches:
            files = [
                {column: partition[column], "path": path}
                for partition in batch.to_pylist()
                for path in _list_data_files(get_path(**partition))
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    file_listing = materialize(
        partitions.mapInArrow(list_files, f"{column} STRING, path STRING")
    )

    def source(
        columns: Sequence[str], transform: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        full_schema, output_schema = (
            to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (table_schema, schema)
        )
        read_schema = pa.schema(map(full_schema.field, columns))

        def read_batches(files: Batches) -> Batches:
            for batch in transform(
                _coalesce_batches(_read_files(files, column, columns), read_schema)
            ):
                yield batch.select(output_schema.names).cast(output_schema)

        return file_listing.repartition(n_tasks, "path").mapInArrow(
            read_batches, schema
        )

    return source


def _list_data_files(folder: str) -> list[str]:
    """List non-hidden, non-empty files, as Spark does. Return [] if `folder` does not exist."""
    try:
        visible = [
            entry
            for entry in os.scandir(folder)
            if not entry.name.startswith(("_", "."))
        ]
    except FileNotFoundError:
        return []
    return [entry.path for entry in visible if entry.is_file() and entry.stat().st_size]


def _read_files(files: Batches, column: str, columns: Sequence[str]) -> Batches:
    """Read `columns` from each file, populating the partition `column` from the file listing."""
    data_columns = [name for name in columns if name != column]
    for file_batch in files:
        for value, path in zip(file_batch[column], file_batch["path"].to_pylist()):
            with pa.OSFile(path) as file:
                reader = pq.ParquetFile(file, page_checksum_verification=True)
                for batch in reader.iter_batches(
                    SCAN_ROWS, columns=data_columns, use_threads=False
                ):
                    yield batch.append_column(column, pa.repeat(value, len(batch)))


def _coalesce_batches(batches: Batches, schema: pa.Schema) -> Batches:
    """Coalesce batches to about `SCAN_ROWS` rows each, filling missing columns with nulls."""
    empty_table = schema.empty_table()
    for first in batches:
        buffered, n_rows = [first], len(first)
        while n_rows < SCAN_ROWS and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_rows += len(batch)
        tables = (pa.Table.from_batches([batch]) for batch in buffered)
        combined = pa.concat_tables(
            [empty_table, *tables], promote_options="permissive"
        )
        yield from combined.select(schema.names).combine_chunks().to_batches()
