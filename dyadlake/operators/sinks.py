"""Protocols for running an operator in a reader's or writer's task, avoiding a JVM round trip."""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


class Sink(Protocol):
    """The last step of a job, which consumes each task's rows as Arrow batches."""

    def __call__(
        self, rows: DataFrame, transform: Callable[[Batches], Batches] = iter
    ) -> DataFrame:
        """Return a plan that consumes and reports on each task's `rows` after `transform`."""


class Source(Protocol):
    """The first step of a job, which reads each task's rows from storage as Arrow batches."""

    def __call__(
        self,
        columns: Sequence[str],
        transform: Callable[[Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Read `columns` and apply `transform` in each task, returning a DataFrame with `schema`."""
