"""Gold layer: the six aggregate tables for analysts, and the totals they are derived from."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.concurrency import run_concurrently
from dyadlake.operators.aggregates import leaderboard
from dyadlake.operators.reconciliation import pending_runs
from dyadlake.operators.skew import join_lookup, of_runs
from dyadlake.operators.totals import GRAIN
from dyadlake.schemas import GOLD, GOLD_KEYS, RUN_KEYS, SIDE_TOTALS, conform_to_schema
from dyadlake.sources.batches import BATCH_COLUMN, make_run_reader
from dyadlake.sources.drafts import STAGING_BATCH_ID
from dyadlake.sources.run_tables import RunTables
from dyadlake.sources.scratch import materialize

TOTALS_TABLE = "side_totals"
LEADERBOARD_TABLE = "tournament_summary"
SHARD_COLUMN = "shard"
RUNS_PER_SHARD = 1000

SCHEMAS = {**GOLD, TOTALS_TABLE: SIDE_TOTALS}
KEYS = {**GOLD_KEYS, TOTALS_TABLE: GRAIN}

_COMMIT_FIELDS = f"{SHARD_COLUMN} INT, version BIGINT, edition BIGINT"


class Gold:
    """The aggregate layer under `root`, with one directory of plain Parquet per table.

    Every row belongs to one run, so only changed runs are recomputed. Runs have few rows here, so
    about `RUNS_PER_SHARD` share a partition, and replacing a run rewrites its whole partition.
    A single commit covers all tables, so updates are atomic and an interruption loses no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: Sequence[str] = tuple(SCHEMAS),
        damaged: bool = False,
    ) -> None:
        self._spark = spark
        self._names = [name for name in names if name in GOLD]
        schemas = {name: f"{SCHEMAS[name]}, {SHARD_COLUMN} INT" for name in names}
        self.store = RunTables(
            spark, root, schemas, SHARD_COLUMN, _COMMIT_FIELDS, damaged
        )

    def missing(self) -> list[str]:
        """Return the names of the tables that have not been published."""
        return [] if self.store.last_batch() else self._names

    def require_published(self) -> None:
        """Raise `LookupError` listing the missing tables, if there are any."""
        if missing := self.missing():
            raise LookupError(
                f"Gold is missing {', '.join(missing)}; refresh the lake."
            )

    def location(self, name: str) -> str:
        """Return the path where external tools can read exactly the table's current rows."""
        return self.store.tables[name].path

    def read(self, name: str) -> DataFrame:
        """Read the table's current rows."""
        self.require_published()
        return self.store.read(name).drop(BATCH_COLUMN, SHARD_COLUMN)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all six tables, keyed by name."""
        return {name: self.read(name) for name in self._names}

    def read_runs(self, runs: DataFrame) -> dict[str, DataFrame]:
        """Read the rows of `runs` from every stored table, scanning only their partitions."""
        read = make_run_reader(self.store.runs(), runs, SHARD_COLUMN)
        return {
            name: read(table).drop(BATCH_COLUMN, SHARD_COLUMN)
            for name, table in self.store.tables.items()
        }

    def runs(self) -> DataFrame:
        """Return the published runs, each with its input `version` and output `edition`."""
        return self.store.runs().drop(BATCH_COLUMN, SHARD_COLUMN)

    def publish(self, tables: Mapping[str, DataFrame], runs: DataFrame) -> None:
        """Overwrite `runs`, which must have a `version`, in every table and refresh the views."""
        store, staging = self.store, self.store.begin()
        records = runs.select(
            "run_id", "version", F.lit(staging.base + 1).alias("edition")
        )
        outputs = {
            name: conform_to_schema(table, SCHEMAS[name])
            for name, table in tables.items()
        }
        colocated_runs = store.runs().join(
            store.places_of(runs), store.place, "left_semi"
        )
        colocated_runs = colocated_runs.join(runs, "run_id", "left_anti").select(
            records.columns
        )
        if (
            staging.base
            and not (colocated_runs := materialize(colocated_runs)).isEmpty()
        ):
            records = records.union(colocated_runs)
            colocated_rows = self.read_runs(colocated_runs)
            outputs = {
                name: df.union(colocated_rows[name]) for name, df in outputs.items()
            }
        shard = F.expr(
            f"int(pmod(xxhash64(run_id), {records.count() // RUNS_PER_SHARD + 1}))"
        )

        def write_table(name: str) -> None:
            sharded = (
                outputs[name]
                .withColumn(SHARD_COLUMN, shard)
                .hint("rebalance", SHARD_COLUMN)
            )
            staging[name].write(
                STAGING_BATCH_ID,
                sharded.sortWithinPartitions(SHARD_COLUMN, *KEYS[name]),
            )

        run_concurrently(self._spark, write_table, outputs)
        store.commit(staging, records.withColumn(SHARD_COLUMN, shard))
        self.expose()

    def expose(self) -> None:
        """Complete any interrupted commit and register a temp view for each table."""
        self.store.begin()
        for name, table in self.read_all().items():
            table.createOrReplaceTempView(name)


class LeaderboardStore:
    """`tournament_summary` alone, for those who keep no lake: stored under `root`, run by run."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gold = Gold(spark, root, [LEADERBOARD_TABLE])

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self._gold.read(LEADERBOARD_TABLE)

    def upsert(self, updates: DataFrame, runs: DataFrame) -> DataFrame:
        """Merge the `updates` for `runs` into the table without recomputing other runs.

        Existing rows of those runs are updated by key, or deleted if absent from `updates`. Returns
        the resulting table with a `change` column: 'kept', 'updated' or 'inserted'.
        """
        merge_keys = list(GOLD_KEYS[LEADERBOARD_TABLE])
        merged_runs = runs.selectExpr("run_id", "true AS merged")
        existing_rows = (
            updates.limit(0) if self._gold.missing() else of_runs(self.read(), runs)
        )
        existing_keys = materialize(
            existing_rows.selectExpr(*merge_keys, "true AS existed")
        )
        self._gold.publish(
            {LEADERBOARD_TABLE: updates}, runs.withColumn("version", F.lit(0))
        )

        stored = self.read()
        flagged = join_lookup(stored, merged_runs, RUN_KEYS, "left").join(
            existing_keys, merge_keys, "left"
        )
        change_expr = "IF(merged, IF(existed, 'updated', 'inserted'), 'kept') AS change"
        return flagged.selectExpr(*stored.columns, change_expr)

    def update(self, rounds: DataFrame, finished: DataFrame) -> DataFrame:
        """Upsert the leaderboards of the runs in `rounds` that are not in `finished`."""
        pending = materialize(pending_runs(rounds, finished))
        return self.upsert(leaderboard(of_runs(rounds, pending)), pending)
