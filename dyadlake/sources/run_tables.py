"""Plain Parquet tables whose partitions are committed together, with a metadata record per run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dyadlake.concurrency import parallel_for_each
from dyadlake.schemas import conform_to_schema
from dyadlake.sources import folders
from dyadlake.sources.batches import BATCH_COLUMN, BatchTable
from dyadlake.sources.drafts import (
    COMMITS,
    STAGING_BATCH_ID,
    Draft,
    TransactionalTables,
)

_SETTLED = "_SETTLED"


class CommitConflictError(RuntimeError):
    """Another writer committed first. None of this writer's changes are visible; it can retry."""


def get_latest_per_run(records: DataFrame) -> DataFrame:
    """Return the record with the highest `batch` for each run."""
    row_number = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc(BATCH_COLUMN))
    )
    return records.withColumn("age", row_number).where("age = 1").drop("age")


class RunTables:
    """Tables under `root`, partitioned by batch and `partition`, with a commit log of runs.

    Partitions are replaced in full, and superseded ones are retired after the commit. Except during
    a commit, reading all files under a table's path returns each current row exactly once. If
    `damaged` is set, unreadable files are skipped, and a run's rows are located by scanning the
    tables as well as the commit log.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        partition: str,
        metadata_ddl: str,
        damaged: bool = False,
    ) -> None:
        self._spark = spark
        self._damaged = damaged
        self._record = f"run_id STRING, {metadata_ddl}"
        self.place = [BATCH_COLUMN, partition]
        replaces_ddl = f"replaces STRUCT<{BATCH_COLUMN}: BIGINT, {partition}: STRING>"
        self._commits = BatchTable(
            spark, f"{root}/commits", f"{self._record}, {replaces_ddl}"
        )
        self.tables = {
            name: BatchTable(
                spark, f"{root}/{name}", schema, "parquet", partition, damaged
            )
            for name, schema in schemas.items()
        }
        self._shared = TransactionalTables(root, self.tables | {COMMITS: self._commits})

    def last_batch(self) -> int:
        """Return the latest committed batch id, or 0 if there is none."""
        return self._commits.next_batch() - 1

    def runs(self) -> DataFrame:
        """Return the current record for each run, with its metadata columns and `batch`."""
        batch_ids = self._commits.batches()
        records = (
            self._commits.read(batch_ids).where("replaces IS NULL").drop("replaces")
        )
        return get_latest_per_run(records) if len(batch_ids) > 1 else records

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, including the partition columns in `place`."""
        table = self.tables[name]
        last_batch_id = self.last_batch()
        df = table.read(table.batches(up_to=last_batch_id))
        if self._is_settled(last_batch_id):
            return df
        stale_partitions = self.replaced_since(last_batch_id - 1)
        return df.join(stale_partitions, self.place, "left_anti").select(df.columns)

    def places_of(self, runs: DataFrame) -> DataFrame:
        """Return the partitions that contain rows for `runs`."""
        sources = [self.runs(), *(map(self.read, self.tables) if self._damaged else ())]
        partitions = (
            df.join(runs, "run_id", "left_semi").select(self.place) for df in sources
        )
        return reduce(DataFrame.union, partitions).distinct()

    def replaced_since(self, batch_id: int) -> DataFrame:
        """Return the partitions replaced by commits after `batch_id`."""
        commits = self._commits.read(range(batch_id + 1, self.last_batch() + 1))
        return commits.where("replaces IS NOT NULL").select("replaces.*")

    def begin(self) -> Draft:
        """Complete any interrupted commit and start a draft of the next batch."""
        draft = self._shared.begin()
        self._settle(draft.base)
        return draft

    def commit(self, draft: Draft, records: DataFrame) -> None:
        """Commit a staged draft, replacing all partitions that contained the runs in `records`."""
        entries = conform_to_schema(records, self._record).withColumn(
            "replaces", F.lit(None)
        )
        if draft.base:
            replaced = self.places_of(records).select(
                F.struct(*self.place).alias("replaces")
            )
            entries = entries.unionByName(replaced, allowMissingColumns=True)
        draft[COMMITS].write(STAGING_BATCH_ID, entries)
        if not (batch_id := draft.commit()):
            raise CommitConflictError(
                f"{self._shared.root} was changed meanwhile; try again."
            )
        self._settle(batch_id)

    def _is_settled(self, batch_id: int) -> bool:
        return batch_id < 2 or folders.exists(
            self._spark, f"{self._commits.folder(batch_id)}/{_SETTLED}"
        )

    def _retire(self, partition: Row) -> None:
        for table in self.tables.values():
            table.retire(*partition)

    def _settle(self, batch_id: int) -> None:
        if not self._is_settled(batch_id):
            parallel_for_each(
                self._retire, self.replaced_since(batch_id - 1).toLocalIterator()
            )
            folders.touch(self._spark, f"{self._commits.folder(batch_id)}/{_SETTLED}")
