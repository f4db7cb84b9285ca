"""Read a tournament engine archive partitioned by run and match.

    bronze/manifests/run_id=<id>/manifest.parquet
    bronze/rounds/run_id=<id>/match_id=<n>/<name>.parquet     one or more files per match
    bronze/llm_raw/run_id=<id>/match_id=<n>/decisions.jsonl   only for matches with a model player

The ids exist only in the directory names, and an id such as 001 stays a string. The files have no
sequence numbers, so these are assigned in implied arrival order: by path, then by row position.

Bronze never appends to a run's stored rounds, so importing a run without one of its files would
lose that file permanently. Every listed file is therefore reconciled against the rows read from it,
and a run is returned only if all its files are intact.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadlake import schemas
from dyadlake.concurrency import run_concurrently
from dyadlake.operators.calls import parse_decision_lines
from dyadlake.operators.skew import join_lookup
from dyadlake.schemas import conform_to_schema
from dyadlake.sources import folders
from dyadlake.sources.scratch import materialize

LISTING_CHUNK = 100_000

_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": True,
    "wholetext": True,
}
_NAME = "[A-Za-z0-9-]+"
_MATCH_FOLDER = f"run_id={_NAME}/match_id=[0-9]{{1,18}}"
_PATH_PATTERNS = {
    "manifests": rf"\Abronze/manifests/run_id={_NAME}/manifest\.parquet\z",
    "rounds": rf"\Abronze/rounds/{_MATCH_FOLDER}/{_NAME}\.parquet\z",
    "llm_raw": rf"\Abronze/llm_raw/{_MATCH_FOLDER}/decisions\.jsonl\z",
}
_CONTENT_COLUMNS = {"manifests": "manifest", "rounds": "rounds", "llm_raw": "lines"}


class Archive(NamedTuple):
    """The three tables and rejected lines of an archive's complete runs, plus a `files` report.

    The report has each file's `path`, its `run_id` and `table_name` if recognised, and the `n_rows`
    it contributes to that table. Skipped files have a `reason`: 'unrecognised', 'unreadable',
    'no_manifest' if the run has no manifest file, or 'incomplete_run' if another file in the run is
    unreadable. `called_at` is null for all calls.
    """

    manifests: DataFrame
    rounds: DataFrame
    calls: DataFrame
    bad_lines: DataFrame
    files: DataFrame


def archive_from_table(files: DataFrame, null_is_empty: bool = False) -> Archive:
    """Build an archive from a table with one row per file; see `schemas.ARCHIVE_FILES`.

    A file with null content is unreadable, unless `null_is_empty` is set and it is not a manifest.
    """

    def explode_non_null(column: str, alias: str) -> DataFrame:
        exploded = files.select("path", F.posexplode(column).alias("position", alias))
        return exploded.where(F.col(alias).isNotNull())

    has_content = _value_by_table(
        {table: F.isnotnull(name) for table, name in _CONTENT_COLUMNS.items()}
    )
    return _build_archive(
        files.select("path", (has_content | F.lit(null_is_empty)).alias("readable")),
        manifests=files.dropna(subset="manifest").selectExpr(
            "path", "0 AS position", "manifest.*"
        ),
        rounds=explode_non_null("rounds", "row").select("path", "position", "row.*"),
        lines=explode_non_null("lines", "line"),
    )


def read_run_folders(spark: SparkSession, root: str) -> Archive:
    """Read the archive under `root` without modifying it.

    A Parquet file is unreadable unless the number of rows read matches its footer. A log is
    unreadable if it cannot be opened or is truncated mid-line.
    """
    file_uri = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    root_pattern = rf"^[^/]*(//[^/]*)?/([^/]+/){{{folders.depth(spark, root)}}}"
    path = F.regexp_replace(file_uri, root_pattern, "").alias("path")

    def read_table(
        name: str, file_format: str, schema: str, *columns: Column
    ) -> DataFrame:
        folder = f"{root}/bronze/{name}"
        sources = [folder] if folders.exists(spark, folder) else []
        return spark.read.load(sources, file_format, schema, **_READ_OPTIONS).select(
            path, *columns
        )

    fields = F.col("*")
    position = F.col("_metadata.row_index").alias("position")
    last_line = F.substring_index("value", "\n", -1)
    is_complete = (last_line == "") | F.try_parse_json(last_line).isNotNull()
    lines = F.regexp_extract_all("value", F.lit(r"(?!\z)([^\n]*?)(?:\r?\n|\z)"))
    lines = F.posexplode(F.when(is_complete, lines)).alias("position", "line")
    scans = [
        read_table("manifests", "parquet", schemas.ARCHIVED_MANIFEST, position, fields),
        read_table("rounds", "parquet", schemas.ARCHIVED_ROUND, position, fields),
        read_table("llm_raw", "text", "value STRING", lines),
    ]
    # These scans skip corrupt files, so run each once to store exactly the rows we reconcile.
    contents = run_concurrently(spark, materialize, scans)
    rows_by_path = reduce(
        DataFrame.union, (df.select("path") for df in contents)
    ).groupBy("path")

    binary_ddl = (
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    )
    n_expected = F.arrow_udf(_read_footer_row_counts, "long")("content").alias(
        "n_stated"
    )
    footers = (
        read_table(name, "binaryFile", binary_ddl, n_expected)
        for name in ("manifests", "rounds")
    )
    files = _list_files(spark, root).join(DataFrame.union(*footers), "path", "left")
    readable = (
        "IF(path LIKE '%.jsonl', size = 0 OR count > 0, n_stated = zeroifnull(count))"
    )
    files = files.join(rows_by_path.count(), "path", "left").selectExpr(
        "path", f"{readable} AS readable"
    )
    return _build_archive(files, *contents)


def _read_footer_row_counts(contents: pa.Array) -> pa.Array:
    """Return the row count from each Parquet footer, or null if it is missing or corrupt."""

    def read_row_count(content: pa.Scalar) -> int | None:
        try:
            return pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows
        except (pa.ArrowException, OSError):
            return None

    return pa.array(list(map(read_row_count, contents)), pa.int64())


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file's `path` and `size`, including the empty and hidden files Spark skips."""
    parts = [schemas.empty_dataframe(spark, "path STRING, size BIGINT")]
    entries = folders.walk(spark, root)
    while chunk := list(islice(entries, LISTING_CHUNK)):
        listing = pa.table([list(column) for column in zip(*chunk)], ["path", "size"])
        parts.append(materialize(spark.createDataFrame(listing)))
    return reduce(DataFrame.union, parts)


def _value_by_table(values: Mapping[str, Column]) -> Column:
    """Select the value for the table matching a file's `path`, or null if it is unrecognised."""
    return F.coalesce(
        *(
            F.when(F.col("path").rlike(_PATH_PATTERNS[table]), values[table])
            for table in _PATH_PATTERNS
        )
    )


def _classify_files(files: DataFrame, *contents: DataFrame) -> DataFrame:
    """Add each file's ids, `table_name`, `reason`, `n_rows` and first sequence number (`start`)."""
    rows = reduce(DataFrame.union, (df.select("path", "position") for df in contents))
    sizes = rows.groupBy("path").agg(
        F.expr("count(*) AS n_rows"), F.expr("max(position) + 1 span")
    )
    table = _value_by_table({name: F.lit(name) for name in _PATH_PATTERNS})
    annotated = files.join(sizes, "path", "left").withColumns(
        {
            "table_name": table,
            "run_id": F.when(
                table.isNotNull(), F.regexp_extract("path", "run_id=([^/]+)", 1)
            ),
            "match_id": F.regexp_extract("path", "match_id=([^/]+)", 1).try_cast(
                "bigint"
            ),
            "span": F.zeroifnull("span"),
        }
    )
    run_window = Window.partitionBy(F.coalesce("run_id", F.concat(F.lit("/"), "path")))
    readable = F.expr(
        "(readable AND (table_name != 'manifests' OR n_rows = 1)) IS TRUE"
    )
    reason = (
        F.when(F.isnull("table_name"), "unrecognised")
        .when(~readable, "unreadable")
        .when(
            ~F.max(F.col("table_name") == "manifests").over(run_window), "no_manifest"
        )
        .when(~F.min(readable).over(run_window), "incomplete_run")
    )
    # Start each run's sequence numbers at a hash of its id to avoid collisions between runs.
    offset = F.sum("span").over(run_window.orderBy("path")) - F.col("span")
    start = F.shiftrightunsigned(F.xxhash64("run_id"), 2) + offset
    return annotated.withColumns({"reason": reason, "start": start}).drop(
        "readable", "span"
    )


def _build_archive(
    files: DataFrame, manifests: DataFrame, rounds: DataFrame, lines: DataFrame
) -> Archive:
    files = materialize(_classify_files(files, manifests, rounds, lines))

    def assign_sequence(df: DataFrame, table: str, seq_column: str) -> DataFrame:
        valid_files = files.where(F.isnull("reason") & (F.col("table_name") == table))
        joined = join_lookup(
            df, valid_files.select("path", *schemas.MATCH_KEYS, "start"), ["path"]
        )
        return joined.withColumn(seq_column, F.expr("start + position"))

    lines = assign_sequence(lines, "llm_raw", "line_seq").drop("start", "position")
    parsed = materialize(parse_decision_lines(lines))
    calls = parsed.where("status = 'ok'").selectExpr(
        "*", "line_seq call_seq", "NULL called_at"
    )
    n_rows = "IF(reason IS NULL, zeroifnull(IF(table_name = 'llm_raw', count, n_rows)), 0) n_rows"
    files_with_counts = files.join(calls.groupBy("path").count(), "path", "left")
    return Archive(
        conform_to_schema(
            assign_sequence(manifests, "manifests", "row_seq"), schemas.MANIFESTS
        ),
        conform_to_schema(assign_sequence(rounds, "rounds", "row_seq"), schemas.ROUNDS),
        conform_to_schema(calls, schemas.CALLS),
        bad_lines=parsed.where("status != 'ok'"),
        files=files_with_counts.selectExpr(
            "path", "run_id", "table_name", "reason", n_rows
        ),
    )
