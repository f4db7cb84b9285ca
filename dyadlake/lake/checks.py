"""Gold data quality check results, stored per run so that only changed runs are checked."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.functions.measures import sums
from dyadlake.lake.gold import Gold
from dyadlake.operators.quality import (
    GOLD_CHECKS,
    Check,
    run_checks_per_run,
    explode_check_results,
)
from dyadlake.sources.batches import BATCH_COLUMN, BatchTable
from dyadlake.sources.drafts import append
from dyadlake.sources.run_tables import get_latest_per_run
from dyadlake.sources.scratch import materialize

# Each array has one count per check in the `suite`.
_RESULTS_SCHEMA = """
    run_id STRING, edition BIGINT, suite BIGINT, n_rows ARRAY<BIGINT>, n_failures ARRAY<BIGINT>"""


class CheckResultStore:
    """Check results stored under `root`, each tagged with the run's Gold version (`edition`).

    A run is pending until a result for its current version is stored, so a crash between publishing
    and checking cannot cause it to be skipped. Changing `checks` makes every run pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gold: Gold,
        checks: Sequence[Check] = GOLD_CHECKS,
    ) -> None:
        self._spark = spark
        self._gold = gold
        self._checks = checks
        self._table = BatchTable(spark, f"{root}/results", _RESULTS_SCHEMA)
        self._suite = zlib.crc32(" ".join(map(".".join, checks)).encode())

    def update(self) -> int | None:
        """Check new or rebuilt runs. Return the result batch number, or None if none are pending."""
        published_df = self._gold.runs().select("run_id", "edition")
        pending_df = materialize(
            published_df.join(self._stored(), published_df.columns, "left_anti")
        )
        if pending_df.isEmpty():
            return None
        results_df = run_checks_per_run(
            self._gold.read_runs(pending_df), pending_df, self._checks
        )
        return append(self._table, results_df.withColumn("suite", F.lit(self._suite)))

    def by_run(self) -> DataFrame:
        """Return `n_rows`, `n_failures` and the result `batch` for each run and check."""
        return self._stored().select(
            "run_id", BATCH_COLUMN, explode_check_results(self._checks)
        )

    def report(self, batch: int | None = None) -> DataFrame:
        """Summarize each check across all of Gold, using only the stored results.

        `n_rows_checked` counts the rows checked in `batch`. `n_failing_runs` and
        `first_failing_run` help locate failures.
        """
        empty_array = "CAST(array() AS ARRAY<BIGINT>)"
        placeholder_df = self._spark.sql(
            f"SELECT {empty_array} AS n_rows, {empty_array} AS n_failures"
        )
        all_checks_df = placeholder_df.select(explode_check_results(self._checks))
        results_df = self.by_run().unionByName(all_checks_df, allowMissingColumns=True)
        n_rows_checked = F.when(F.col(BATCH_COLUMN) == F.lit(batch), F.col("n_rows"))
        grouped_by_check = results_df.withColumn(
            "n_rows_checked", n_rows_checked
        ).groupBy(*Check._fields)
        return grouped_by_check.agg(
            *sums("n_rows", "n_failures"),
            F.expr("count_if(n_failures > 0) = 0 AS passed"),
            *sums("n_rows_checked"),
            F.expr("count_if(n_failures > 0) AS n_failing_runs"),
            F.expr("min(IF(n_failures > 0, run_id, NULL)) AS first_failing_run"),
        )

    def _stored(self) -> DataFrame:
        return get_latest_per_run(
            self._table.read().where(F.col("suite") == self._suite)
        )
