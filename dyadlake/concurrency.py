"""Helpers for running independent Spark actions or file system calls concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_CALLS = 16
MAX_QUEUED_CALLS = 1000

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in threads that inherit the caller's job group and tags."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def parallel_for_each(func: Callable[[Item], object], items: Iterator[Item]) -> None:
    """Apply `func` to items concurrently, in bounded chunks, to overlap remote file system I/O."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        while chunk := list(islice(items, MAX_QUEUED_CALLS)):
            list(pool.map(func, chunk))
