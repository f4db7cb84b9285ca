"""Entry point for refreshing a lake and querying its tables by name."""

import logging
from collections.abc import Collection
from datetime import timedelta
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dyadlake.functions.measures import sums
from dyadlake.lake.bronze import Bronze
from dyadlake.lake.checks import CheckResultStore
from dyadlake.lake.gold import TOTALS_TABLE, Gold
from dyadlake.lake.names import Layer, LakeCatalog
from dyadlake.lake.replays import ReplayStore
from dyadlake.lake.silver import Silver
from dyadlake.operators.aggregates import build_gold_tables, match_results
from dyadlake.operators.backtests import Rules, register_rules
from dyadlake.operators.enrichment import DEFAULT_WINDOW_SIZES, Sizes
from dyadlake.operators.quality import Check, failing_rows, run_checks
from dyadlake.operators.totals import silver_totals
from dyadlake.schemas import GOLD
from dyadlake.sources import folders
from dyadlake.sources.batches import RETIRED
from dyadlake.sources.drafts import find_stale_staging_dirs
from dyadlake.sources.scratch import materialize

log = logging.getLogger(__name__)

BRONZE_VIEWS = (
    "bronze_manifests",
    "bronze_rounds",
    "bronze_llm_raw",
    "bronze_decisions",
)
TABLE_NAMES = (*BRONZE_VIEWS, "silver_rounds", *GOLD, "match_results")
# Tables partitioned by run, for which even file listing is expensive.
_PER_RUN_VIEWS = ("bronze_rounds", "bronze_llm_raw", "silver_rounds")


class Refresh(NamedTuple):
    """The result of a refresh: enriched and published run counts, and data quality results."""

    n_enriched_runs: int
    n_published_runs: int
    checks: list[Row]

    @property
    def failed_checks(self) -> list[Row]:
        """The checks that did not pass."""
        return [check for check in self.checks if not check.passed]


class Lake:
    """Bronze, Silver and Gold under `root`, on any file system that Spark can write to.

    Producers may load Bronze at any time. If two refreshes or rebuilds overlap, the later one may
    fail with `CommitConflictError` and is safe to retry. `damaged` is used by `repair`: it lets
    Silver and Gold skip unreadable files.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, damaged: bool = False
    ) -> None:
        self._spark, self._root = spark, root
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.silver = Silver(spark, f"{root}/silver", damaged)
        self.gold = Gold(spark, f"{root}/gold", damaged=damaged)
        self.checks = CheckResultStore(spark, f"{root}/checks", self.gold)
        self.names = LakeCatalog(spark, f"{root}/databases", self._layers())
        self.replays = ReplayStore(spark, f"{root}/replays")

    def _layers(self) -> list[Layer]:
        bronze = self.bronze
        silver = self.silver.store
        gold = self.gold.store
        bronze_tables = {"bronze_rounds": bronze.tables["rounds"]}
        gold_tables = {name: gold.tables[name] for name in GOLD}
        return [
            Layer(bronze_tables, bronze.last_batch, lambda: bronze.runs("rounds")),
            Layer(
                {"silver_rounds": silver.tables["rounds"]},
                silver.last_batch,
                lambda: silver.runs().where("n_rows > 0"),
                silver.replaced_since,
            ),
            Layer(gold_tables, gold.last_batch, gold.runs, gold.replaced_since),
        ]

    def refresh(
        self, sizes: Sizes = DEFAULT_WINDOW_SIZES, *, skip_gold: bool = False
    ) -> Refresh:
        """Enrich the runs missing from Silver, update Gold and validate the changed data.

        `sizes` applies to newly enriched runs only. Failed checks are logged and returned, but do
        not abort the refresh. Safe to rerun after an interruption at any point.
        """
        n_enriched = self._enrich(
            self.silver.pending(self.bronze.runs("rounds")), sizes
        )
        if skip_gold:
            return Refresh(n_enriched, 0, [])
        n_published = self.publish_gold()
        result = Refresh(
            n_enriched, n_published, self.checks.report(self.checks.update()).collect()
        )
        for check in result.failed_checks:
            log.warning("Data check failed: %s", check.asDict())
        return result

    def rebuild(self, runs: DataFrame, sizes: Sizes, *, force: bool = False) -> int:
        """Re-enrich `runs` from Bronze and return how many of them had rounds.

        Unless `force` is set, a run is skipped if it was last built with these `sizes`, or from
        rounds that are not in Bronze. The next refresh republishes and revalidates all the others,
        whether or not they have rounds.
        """
        pending = (
            runs.select("run_id")
            .distinct()
            .join(self.bronze.runs("rounds"), "run_id", "left")
        )
        if not force:
            same_sizes = f"rolling_window = {sizes.rolling_window} AND bucket_size = {sizes.bucket_size}"
            pending = pending.withColumn("finished", F.isnotnull("n_rows"))
            up_to_date = (
                self.silver.builds().where(same_sizes).select("run_id", "finished")
            )
            skipped = up_to_date.union(
                self.silver.runs().select("run_id", F.lit(False))
            )
            pending = pending.join(skipped, ["run_id", "finished"], "left_anti")
        return self._enrich(materialize(pending), sizes)

    def copy_runs(self, source: "Lake", runs: DataFrame) -> Refresh:
        """Copy `runs` unchanged from another lake's Bronze layer, then refresh."""
        manifests = source.bronze.read("manifests").join(runs, "run_id", "left_semi")
        logs = (source.bronze.read_runs(name, runs) for name in ("rounds", "llm_raw"))
        self.bronze.ingest(manifests, *logs)
        return self.refresh()

    def _enrich(self, runs: DataFrame, sizes: Sizes) -> int:
        n_runs = self.silver.put(self.bronze.read_runs("rounds", runs), runs, sizes)
        self.names.follow()
        return n_runs

    def publish_gold(self, *, in_full: bool = False) -> int:
        """Build Gold from Silver and the manifests for changed runs, or all runs if `in_full`.

        Returns the number of runs published. If there are none, no rows are written.
        """
        runs = materialize(self._versions() if in_full else self._unpublished())
        n_runs = runs.count()
        if n_runs or self.gold.missing():
            totals = materialize(silver_totals(self.silver.scan(runs)))
            manifests = self.bronze.read("manifests").join(runs, "run_id", "left_semi")
            tables = build_gold_tables(totals, manifests, separately=True)
            self.gold.publish({**tables, TOTALS_TABLE: totals}, runs)
        else:
            self.gold.expose()
        self.names.follow()
        return n_runs

    def is_current(self) -> bool:
        """Return whether Gold is up to date with Bronze and Silver."""
        unenriched = self.bronze.runs("rounds").join(
            self.silver.runs(), "run_id", "left_anti"
        )
        return (
            unenriched.select("run_id")
            .union(self._unpublished().select("run_id"))
            .isEmpty()
        )

    def _versions(self) -> DataFrame:
        """Return a `version` per run that increases on manifest ingestion and each Silver write."""
        layers = self.bronze.runs(), self.silver.builds()
        records = (layer.select("run_id", "batch") for layer in layers)
        return (
            DataFrame.union(*records)
            .groupBy("run_id")
            .agg(F.sum("batch").alias("version"))
        )

    def _unpublished(self) -> DataFrame:
        return self._versions().join(
            self.gold.runs(), ["run_id", "version"], "left_anti"
        )

    def load_report(self) -> DataFrame:
        """Report per manifest which load delivered its rounds, row counts and if Silver is pending.

        The counts were recorded at write time, so only commit records are read.
        """
        bronze_counts = self.bronze.records().selectExpr(
            "run_id",
            "table_name = 'manifests' AS is_manifest",
            "IF(table_name = 'rounds', delivery, NULL) AS rounds_load",
            "IF(table_name = 'rounds', n_matches, NULL) AS n_matches",
            "IF(table_name = 'rounds', n_rows, NULL) AS bronze_rows",
            "IF(table_name = 'llm_raw', n_rows, NULL) AS n_llm_decisions",
        )
        silver_counts = self.silver.runs().selectExpr("run_id", "n_rows AS silver_rows")
        by_run = bronze_counts.unionByName(
            silver_counts, allowMissingColumns=True
        ).groupBy("run_id")
        report = by_run.agg(
            F.bool_or("is_manifest").alias("has_manifest"),
            F.max("rounds_load").alias("rounds_load"),
            *sums("n_matches", "bronze_rows", "n_llm_decisions", "silver_rows"),
            F.expr("count(bronze_rows) > count(silver_rows) AS pending"),
        )
        return report.where("has_manifest").drop("has_manifest")

    def check_gold(self) -> DataFrame:
        """Run the declared data quality checks on all of Gold. See `checks` for stored results."""
        return run_checks(self.gold.read_all())

    def failing_rows(self, check: Check | Row) -> DataFrame:
        """Return the Gold rows that fail `check`, given as a `Check` or a row of `check_gold`."""
        return failing_rows(self.gold.read(check.table_name), check)

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a stored table; see `TABLE_NAMES`."""
        if name in BRONZE_VIEWS:
            return self.bronze.read(name.removeprefix("bronze_"))
        if name == "silver_rounds":
            return self.silver.read()
        if name == "match_results":
            return match_results(self.gold.read(TOTALS_TABLE))
        if name in GOLD:
            return self.gold.read(name)
        raise LookupError(
            f"Unknown table {name!r}. Valid names: {', '.join(TABLE_NAMES)}"
        )

    def expose(self, exclude: Collection[str] = ()) -> None:
        """Create or replace a temp view for each stored table, and drop those in `exclude`."""
        missing = self.gold.missing()
        for name in TABLE_NAMES:
            if name in exclude or (missing and name in (*missing, "match_results")):
                self._spark.catalog.dropTempView(name)
            else:
                self.table(name).createOrReplaceTempView(name)

    def sql(self, query: str, rules: Rules | None = None) -> DataFrame:
        """Run a Spark SQL query against the current tables of all three layers.

        Files of rounds and LLM calls are listed only if the query needs them, and a filter on
        `run_id` prunes their partitions. If `rules` is given, the query can apply them through the
        table function in `operators.backtests`.
        """
        if rules:
            register_rules(self._spark, rules)
        return self._answer(
            query, [name for name in _PER_RUN_VIEWS if name not in query.lower()]
        )

    def _answer(self, query: str, exclude: Collection[str] = ()) -> DataFrame:
        self.expose(exclude)
        try:
            return self._spark.sql(query)
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                if exclude:
                    # A user-defined view may depend on a table that the query does not mention.
                    return self._answer(query)
                self.gold.require_published()
            raise

    def expired_folders(self, draft_days: float = 7) -> list[str]:
        """List retired directories, and abandoned staging directories at least `draft_days` old.

        New readers do not need them. Deleting them is left to a retention job.
        """
        layer_glob, spark = f"{self._root}/*", self._spark
        patterns = (f"{layer_glob}/{RETIRED}/*", f"{layer_glob}/*/{RETIRED}/*")
        retired = [
            path for pattern in patterns for path in folders.glob_paths(spark, pattern)
        ]
        return retired + find_stale_staging_dirs(
            spark, layer_glob, timedelta(draft_days).total_seconds()
        )
