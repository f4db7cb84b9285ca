"""Incrementally maintained tables that stay exact despite late or out-of-order rows.

Late rows must never be dropped, so no watermark could evict anything from Spark's state store.
State is kept in Parquet instead. Each micro-batch is appended to a journal. Only the small groups
it affects, such as a hundred rounds of one match, are recomputed with ordinary batch operators, and
their aggregates are rolled up. Every write is keyed by micro-batch id, so replay after a restart is
idempotent and performs only the missing writes.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dyadlake.schemas import column_types, conform_to_schema
from dyadlake.sources.batches import BATCH_COLUMN, BatchTable

REVISION = "revision"


class Stage(NamedTuple):
    """A derived table. `key` is the upstream table's key or a prefix of it.

    `compute` receives all rows to date for the affected values of `key`. A stage that only totals
    the `sums` columns receives a smaller, equivalent input: its previous totals plus the deltas.
    """

    name: str
    key: Sequence[str]
    schema: str
    compute: Callable[[DataFrame], DataFrame]
    sums: Sequence[str] = ()


def start_foreach_batch(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    **trigger: Any,
) -> StreamingQuery:
    """Start a query that calls `on_batch` per micro-batch. Triggers `availableNow` by default."""
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def get_covering_segments(batch_id: int) -> set[int]:
    """Return the segments covering batches 0 to `batch_id`, one per set bit in the batch count."""
    count = batch_id + 1
    return (
        {batch_id} | get_covering_segments((count & (count - 1)) - 1)
        if count > 0
        else set()
    )


class _UpsertTable:
    """A table that upserts each micro-batch by `key`.

    Segments are compacted like carries in a binary counter, so only O(log n) are active at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], schema: str
    ) -> None:
        self.key = key
        self.files = BatchTable(spark, path, f"{schema}, {REVISION} BIGINT")

    def put(self, batch_id: int, df: DataFrame) -> None:
        # Retain compacted segments for one extra micro-batch so in-flight reads can finish.
        for segment in get_covering_segments(batch_id - 2) - get_covering_segments(
            batch_id - 1
        ):
            self.files.retire(segment)
        df = conform_to_schema(
            df.withColumn(REVISION, F.lit(batch_id)), self.files.schema
        )
        if to_compact := get_covering_segments(batch_id - 1) - get_covering_segments(
            batch_id
        ):
            df = self._latest(df.union(self.files.read(to_compact).drop(BATCH_COLUMN)))
        self.files.write(batch_id, df.sortWithinPartitions(*self.key))

    def written_in(self, batch_id: int) -> DataFrame:
        return (
            self.files.read([batch_id])
            .where(F.col(REVISION) == batch_id)
            .drop(BATCH_COLUMN)
        )

    def as_of(
        self, batch_id: int, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = key_filter(
            self.files.read(get_covering_segments(batch_id)).drop(BATCH_COLUMN)
        )
        return self._latest(df) if len(get_covering_segments(batch_id)) > 1 else df

    def _latest(self, df: DataFrame) -> DataFrame:
        max_revision = F.max(REVISION).over(Window.partitionBy(*self.key))
        return (
            df.withColumn("newest", max_revision)
            .where(f"{REVISION} = newest")
            .drop("newest")
        )


class _AffectedGroups:
    """The group keys present in one micro-batch."""

    def __init__(self, keys: DataFrame) -> None:
        self.keys = keys

    @cached_property
    def _ranges(self) -> dict[str, Column]:
        names = self.keys.columns
        bounds = self.keys.agg(
            *(F.array(F.min(name), F.max(name)) for name in names)
        ).first()
        return {
            name: F.col(name).between(*min_max) for name, min_max in zip(names, bounds)
        }

    def by(self, key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
        """Return a filter for the affected `key` values. Range predicates push down to Parquet."""

        def filter_affected(df: DataFrame) -> DataFrame:
            for name in key:
                df = df.where(self._ranges[name])
            return df.join(self.keys.select(*key).distinct(), list(key), "left_semi")

        return filter_affected


class LiveTable:
    """The output of the last of `stages`, maintained incrementally under `folder` from `stream`."""

    def __init__(self, stream: DataFrame, folder: str, *stages: Stage) -> None:
        spark = stream.sparkSession
        schema = stream.schema.toDDL()
        key = stages[0].key
        self._feed = stream
        self._folder = folder
        self._key = key
        self._journal = BatchTable(spark, f"{folder}/journal", schema)
        # The index maps each group to the journal batches that contain its rows.
        key_schema = ", ".join(f"{name} {column_types(schema)[name]}" for name in key)
        self._index = _UpsertTable(
            spark, f"{folder}/index", [*key, REVISION], key_schema
        )
        self._stages = [
            (
                stage,
                _UpsertTable(spark, f"{folder}/{stage.name}", stage.key, stage.schema),
            )
            for stage in stages
        ]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. `processingTime="1 minute"`."""
        return start_foreach_batch(
            self._feed, self.apply, f"{self._folder}/checkpoint", **trigger
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        _, table = self._stages[-1]
        return table.as_of(max(table.files.batches(), default=-1), lambda df: df).drop(
            REVISION
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the journal and each stage, skipping writes already completed."""
        if not self._journal.has(batch_id):
            self._journal.write(batch_id, batch_df.sortWithinPartitions(*self._key))
        new_rows = self._journal.read([batch_id]).drop(BATCH_COLUMN)
        if not self._index.files.has(batch_id):
            self._index.put(batch_id, new_rows.select(*self._key).distinct())
        affected = _AffectedGroups(self._index.written_in(batch_id).drop(REVISION))
        source = None
        for stage, target in self._stages:
            if not target.files.has(batch_id):
                inputs = source.written_in(batch_id) if source else new_rows
                if batch_id > 0 and source is None:
                    inputs = inputs.unionByName(self._earlier_rows(affected, batch_id))
                elif batch_id > 0 and stage.sums:
                    inputs = _add_previous_totals(
                        inputs, source, target, stage.sums, affected, batch_id
                    )
                elif batch_id > 0:
                    inputs = source.as_of(batch_id, affected.by(stage.key))
                target.put(batch_id, stage.compute(inputs))
            source = target

    def _earlier_rows(self, affected: _AffectedGroups, batch_id: int) -> DataFrame:
        """Read the affected groups' earlier journal rows, using the index to prune batches."""
        key_filter = affected.by(self._key)
        entries = key_filter(
            self._index.files.read(get_covering_segments(batch_id - 1))
        )
        batch_ids = [
            revision for (revision,) in entries.select(REVISION).distinct().collect()
        ]
        return key_filter(self._journal.read(batch_ids).drop(BATCH_COLUMN))


def _add_previous_totals(
    updates: DataFrame,
    source: _UpsertTable,
    target: _UpsertTable,
    sum_columns: Sequence[str],
    affected: _AffectedGroups,
    batch_id: int,
) -> DataFrame:
    """Union `updates` with `target`'s previous totals and retractions of replaced `source` rows."""
    replaced = source.as_of(batch_id - 1, affected.by(source.key))
    retractions = replaced.withColumns({name: -F.col(name) for name in sum_columns})
    totals = target.as_of(batch_id - 1, affected.by(target.key))
    return updates.unionByName(retractions).unionByName(
        totals, allowMissingColumns=True
    )
