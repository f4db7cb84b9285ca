"""Utilities for listing and renaming directories on any Hadoop-compatible file system."""

import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, suppress
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

from dyadlake.settings import session_settings

LISTING_TASKS_PER_CORE = 2
SMALL_FILES_PER_TASK = 256

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SCHEME_AND_HOST = re.compile(r"([^:/]+:)?(//[^/]*)?")


@lru_cache(maxsize=32)
def _get_hadoop_fs(context: SparkContext, top: str) -> tuple[JavaObject, JavaClass]:
    """Return the Hadoop FileSystem for the root URI `top`, along with the Path class.

    Cached because the lookup takes more Py4J calls than a rename does.
    """
    path_class = getattr(context._jvm, "org.apache.hadoop.fs.Path")
    return path_class(top).getFileSystem(context._jsc.hadoopConfiguration()), path_class


@lru_cache(maxsize=32)
def _is_local(context: SparkContext, top: str) -> bool:
    return _get_hadoop_fs(context, top)[0].getUri().getScheme() == "file"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    fs, path_class = _get_hadoop_fs(
        spark.sparkContext, f"{_SCHEME_AND_HOST.match(path)[0]}/"
    )
    return fs, path_class(path)


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Convert `path` to an OS path, or return None if it is not on the local file system."""
    prefix = _SCHEME_AND_HOST.match(path)[0]
    if not _is_local(spark.sparkContext, f"{prefix}/"):
        return None
    if path.startswith(f"{prefix}/"):
        return os.path.normpath(path.removeprefix(prefix))
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps file listing tasks to avoid one task per directory."""
    n_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return session_settings(spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)})


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session and tune it to scan up to `SMALL_FILES_PER_TASK` small files per task.

    Spark estimates the cost of opening a file in megabytes, so small runs produce many short tasks,
    each with its own shuffle files. Input splits follow the config of the session that created the
    scan.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    conf = session._jsparkSession.sessionState().conf()
    open_cost = conf.filesMaxPartitionBytes() // SMALL_FILES_PER_TASK
    session.conf.set(
        "spark.sql.files.openCostInBytes", min(open_cost, conf.filesOpenCostInBytes())
    )
    return session


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    if local_path := to_local_path(spark, path):
        return os.path.exists(local_path)
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield (relative path, size) for every file under `path`, including empty and hidden files."""
    fs, root = resolve(spark, path)

    def walk_directory(directory: JavaObject, prefix: str) -> Iterator[tuple[str, int]]:
        for status in fs.listStatus(directory):
            hadoop_path = status.getPath()
            relative_path = prefix + hadoop_path.getName()
            if status.isDirectory():
                yield from walk_directory(hadoop_path, f"{relative_path}/")
            else:
                yield relative_path, status.getLen()

    return walk_directory(root, "")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, absolute path including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if missing, tolerating concurrent calls."""
    fs, hadoop_path = resolve(spark, path)
    try:
        fs.createNewFile(hadoop_path)
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory within its file system."""
    local_source = to_local_path(spark, path)
    local_target = to_local_path(spark, new_path)
    if local_source and local_target and os.path.isdir(local_source):
        # A JVM round trip takes far longer than the rename. Fall back to Hadoop if this fails.
        with suppress(OSError):
            os.makedirs(os.path.dirname(local_target), exist_ok=True)
            os.rename(local_source, local_target)
            return
    (fs, source), (_, target) = resolve(spark, path), resolve(spark, new_path)
    move_error = OSError(f"Could not move {path} to {new_path}")
    fs.mkdirs(target.getParent())
    try:
        moved = fs.rename(source, target)
    except Py4JJavaError as error:
        raise move_error from error
    if not moved:
        raise move_error


def move_if_present(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory unless it is missing or another process moves it first."""
    try:
        if exists(spark, path):
            move(spark, path, new_path)
    except OSError:
        if exists(spark, path):
            raise
