"""Silver layer: cleaned, enriched, player-centric rounds, updated incrementally by run."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.operators.cleaning import MATCH_PARTITION_KEYS, PartitionPlan
from dyadlake.operators.enrichment import DEFAULT_WINDOW_SIZES, Sizes, enrich_rounds
from dyadlake.operators.sinks import Source
from dyadlake.operators.skew import of_runs, run_sizes, filter_by_run_condition
from dyadlake.schemas import SILVER_ROUNDS
from dyadlake.settings import max_task_rows
from dyadlake.sources.batches import BATCH_COLUMN, make_run_reader
from dyadlake.sources.drafts import STAGING_BATCH_ID
from dyadlake.sources.run_tables import RunTables
from dyadlake.sources.scratch import materialize

FEWEST_ROWS_PER_TASK = 10_000
# A run is written by one task as one file, unless it exceeds 1 / CHUNKS_PER_TASK of a task's rows.
CHUNKS_PER_TASK = 4
# Aggregation tasks hold few rows in memory at a time, so they can process more than sorting tasks.
SCANNED_ROWS_PER_TASK = 4_000_000

_COMMIT_FIELDS = "rolling_window INT, bucket_size INT, n_rows BIGINT, finished BOOLEAN"


class Silver:
    """The enriched layer under `root`: plain Parquet in `rounds/`, partitioned by run.

    A run is finished once it has a record in `commits`, which is written after its rows. A run
    with no raw rounds is never marked finished, so it is enriched when they arrive. Rebuilding a
    run rewrites only that run's rows.
    """

    def __init__(self, spark: SparkSession, root: str, damaged: bool = False) -> None:
        self.store = RunTables(
            spark, root, {"rounds": SILVER_ROUNDS}, "run_id", _COMMIT_FIELDS, damaged
        )

    def location(self) -> str:
        """Return the path where external tools can read exactly the current rows."""
        return self.store.tables["rounds"].path

    def read(self, runs: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the partitions of `runs` if given."""
        if runs is None:
            return self.store.read("rounds").drop(BATCH_COLUMN)
        return make_run_reader(self.builds(), runs)(self.store.tables["rounds"]).drop(
            BATCH_COLUMN
        )

    def scan(self, runs: DataFrame | None = None) -> DataFrame | Source:
        """Return the same rows as `read` for `operators.totals`, as a `Source` where supported.

        A `Source` gets its partitions from the commit log, without listing them on the driver.
        """
        table = self.store.tables["rounds"]
        if not table.has_source():
            return self.read(runs)
        builds = (
            self.builds()
            if runs is None
            else self.builds().join(runs, "run_id", "left_semi")
        )
        n_rows = builds.agg(F.sum("n_rows")).first()[0] or 0
        n_cores = builds.sparkSession.sparkContext.defaultParallelism
        n_waves = n_rows // (SCANNED_ROWS_PER_TASK * n_cores) + 1
        return table.source(
            builds, min(n_waves * n_cores, n_rows // FEWEST_ROWS_PER_TASK + 1)
        )

    def builds(self) -> DataFrame:
        """Return each run's latest build: its window sizes, `n_rows`, `batch` and `finished`."""
        return self.store.runs()

    def runs(self) -> DataFrame:
        """Return the `builds` of the finished runs."""
        return self.builds().where("finished").drop("finished")

    def pending(self, available_runs: DataFrame) -> DataFrame:
        """Return a snapshot of the unfinished runs in `available_runs` (one row per run)."""
        return materialize(available_runs.join(self.runs(), "run_id", "left_anti"))

    def enrich_pending(
        self, rounds: DataFrame, sizes: Sizes = DEFAULT_WINDOW_SIZES
    ) -> int:
        """Build the unfinished runs in `rounds` and return their count."""
        finished = self.runs().selectExpr("run_id", "true AS finished")
        runs = materialize(run_sizes(rounds).join(finished, "run_id", "left"))
        is_pending = "finished IS NULL"
        return self.put(
            filter_by_run_condition(rounds, runs, is_pending),
            runs.where(is_pending),
            sizes,
        )

    def enrich(
        self, rounds: DataFrame, runs: DataFrame, sizes: Sizes = DEFAULT_WINDOW_SIZES
    ) -> int:
        """Build `runs` from `rounds`, even if already finished, and return how many had rounds."""
        selected_rounds = of_runs(rounds, runs)
        return self.put(selected_rounds, materialize(run_sizes(selected_rounds)), sizes)

    def put(
        self, rounds: DataFrame, runs: DataFrame, sizes: Sizes = DEFAULT_WINDOW_SIZES
    ) -> int:
        """Like `enrich`, but scan the raw `rounds` once, given their `skew.run_sizes` as `runs`.

        A run is marked finished even if cleaning drops all its rows. Null sizes in `runs` mean a
        run has no raw rounds; its existing rows are removed and its build is still recorded.
        """
        staging = self.store.begin()
        stats_exprs = ("count(*)", "count(n_rows)", "sum(n_rows)", "max(largest_match)")
        n_runs, n_runs_with_rounds, n_rows, max_match_rows = runs.selectExpr(
            *stats_exprs
        ).first()
        if n_runs == 0:
            return 0
        rounds, partition_plan = _repartition_by_run(
            rounds, runs, n_rows or 0, max_match_rows or 0
        )
        table = staging["rounds"]
        enrich = partial(enrich_rounds, rounds, sizes, partition_plan)
        if table.has_sink():
            counts = table.write_through(
                STAGING_BATCH_ID, lambda sink: enrich(sink=sink)
            )
        else:
            counts = table.write_counted(STAGING_BATCH_ID, enrich(), n_runs)

        size_columns = (F.lit(size).alias(name) for name, size in asdict(sizes).items())
        records = runs.select(
            "run_id", *size_columns, F.expr("n_rows IS NOT NULL AS finished")
        )
        self.store.commit(
            staging, records.join(counts, "run_id", "left").fillna({"n_rows": 0})
        )
        return n_runs_with_rounds


def _repartition_by_run(
    rounds: DataFrame, runs: DataFrame, n_rows: int, max_match_rows: int
) -> tuple[DataFrame, PartitionPlan]:
    """Plan partitioning by run from known sizes, salting large runs by match across tasks."""
    spark = rounds.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = -(-n_rows // max_task_rows(spark))
    n_tasks = max(
        min_tasks, min(shuffle_partitions, n_rows // FEWEST_ROWS_PER_TASK + 1)
    )
    rows_per_chunk = n_rows // (CHUNKS_PER_TASK * n_tasks) + 1
    # Safe to broadcast: fewer than `CHUNKS_PER_TASK * n_tasks` runs can be this large.
    large_runs = runs.where(F.col("n_rows") > rows_per_chunk)
    large_runs = F.broadcast(
        large_runs.selectExpr("run_id", f"n_rows div {rows_per_chunk} + 1 AS n_pieces")
    )
    salt = "pmod(xxhash64(match_id), coalesce(n_pieces, 1))"
    partition_id = F.expr(f"int(pmod(hash(run_id) + {salt}, {n_tasks}))")
    return rounds.join(large_runs, "run_id", "left"), PartitionPlan(
        partition_id, n_tasks, max_match_rows
    )
