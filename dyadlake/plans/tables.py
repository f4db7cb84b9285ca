"""Resolve a job's tables from `data_dir`, which is either a raw input directory or a lake root.

On a lake, jobs that can be served from Gold or from the stored totals do not scan any rounds.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from dyadlake.lake import Lake
from dyadlake.lake.gold import TOTALS_TABLE
from dyadlake.operators import aggregates
from dyadlake.operators.reconciliation import finished_runs
from dyadlake.operators.skew import of_runs
from dyadlake.operators.totals import EXTRAS, POINTS, REACTIONS, SCORES, raw_totals
from dyadlake.schemas import GOLD
from dyadlake.sources import inputs
from dyadlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_BRONZE_TABLE_NAMES = {
    "run_manifests": "manifests",
    "match_rounds": "rounds",
    "llm_decisions": "llm_raw",
}


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using Bronze if `data_dir` is a lake and Bronze stores that table."""
    bronze = Lake(spark, data_dir).bronze
    if name in _BRONZE_TABLE_NAMES and bronze.last_batch():
        return bronze.read(_BRONZE_TABLE_NAMES[name])
    return inputs.read_table(spark, data_dir, name)


def open_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order of `names`."""
    return [open_table(spark, data_dir, name) for name in names]


def enriched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs completed in Silver, from a lake's commits or else from `silver_attempts`."""
    lake = Lake(spark, data_dir)
    if lake.bronze.last_batch():
        return lake.silver.runs()
    return finished_runs(inputs.read_table(spark, data_dir, "silver_attempts"))


def open_gold(spark: SparkSession, data_dir: str) -> "GoldSource":
    """Open the published Gold under `data_dir`, falling back to computing it from raw rounds."""
    lake = Lake(spark, data_dir)
    if lake.gold.missing():
        rounds = open_table(spark, data_dir, "match_rounds")
        return RawGold(rounds, lambda: open_table(spark, data_dir, "run_manifests"))
    if not lake.is_current():
        log.warning(
            "Gold under %s is behind what has arrived; refresh the lake.", data_dir
        )
    return StoredGold(lake)


class GoldSource(ABC):
    """Interface for reading Gold tables by name and the per-side tables they are built from."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the named Gold table."""

    @abstractmethod
    def tables(self) -> dict[str, DataFrame]:
        """Return all six Gold tables. Cheaper than separate lookups when a job needs several."""

    @abstractmethod
    def totals(self, extras: Collection[str] = ()) -> DataFrame:
        """Return the totals table (see `operators.totals`) with at least the `extras` columns."""

    @abstractmethod
    def runs_with_results(self) -> DataFrame:
        """Return the catalog rows for runs that have a leaderboard."""

    @abstractmethod
    def of_runs(self, runs: DataFrame) -> "GoldSource":
        """Return a source with results filtered to `runs`. The run catalog is not filtered."""

    def where(self, condition: Column | str) -> "GoldSource":
        """Return a source with results filtered to runs whose settings match `condition`."""
        return self.of_runs(self["run_catalog"].where(condition))

    def results(self) -> DataFrame:
        """Return the result for each side of a match; see `aggregates.match_results`."""
        return aggregates.match_results(self.totals([SCORES]))


@dataclass(frozen=True)
class RawGold(GoldSource):
    """Gold source that computes tables directly from raw rounds. Each lookup rescans its input.

    Manifests are loaded lazily, only for the tables that need them.
    """

    rounds: DataFrame
    manifests: Callable[[], DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        match name:
            case "tournament_summary":
                return aggregates.leaderboard(self.rounds)
            case "matchup_matrix":
                return aggregates.matchup_matrix(self.results())
            case "behavioral_drift":
                return aggregates.behavioral_drift(self.totals([POINTS]))
            case "forgiveness_index":
                return aggregates.forgiveness_index(self.totals([REACTIONS]))
            case "run_catalog":
                return aggregates.run_catalog(self.manifests())
            case "cross_run_summary":
                return aggregates.cross_run_summary(
                    self["tournament_summary"], self.manifests()
                )
        raise LookupError(f"Unknown table {name!r}. Valid names: {', '.join(GOLD)}")

    def tables(self) -> dict[str, DataFrame]:
        return aggregates.build_gold_tables(
            materialize(self.totals(EXTRAS)), self.manifests()
        )

    def totals(self, extras: Collection[str] = ()) -> DataFrame:
        return raw_totals(self.rounds, extras)

    def runs_with_results(self) -> DataFrame:
        return aggregates.runs_with_results(self.manifests(), self.rounds)

    def of_runs(self, runs: DataFrame) -> GoldSource:
        return RawGold(of_runs(self.rounds, runs), self.manifests)


@dataclass(frozen=True)
class StoredGold(GoldSource):
    """Gold source that reads a lake's tables, filtered to the runs present in all `selections`."""

    lake: Lake
    selections: tuple[DataFrame, ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        df = self.lake.table(name)
        return df if name == "run_catalog" else reduce(of_runs, self.selections, df)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in GOLD}

    def totals(self, extras: Collection[str] = ()) -> DataFrame:
        return reduce(of_runs, self.selections, self.lake.gold.read(TOTALS_TABLE))

    def runs_with_results(self) -> DataFrame:
        return self["run_catalog"].join(
            self["tournament_summary"], "run_id", "left_semi"
        )

    def of_runs(self, runs: DataFrame) -> GoldSource:
        return StoredGold(self.lake, (*self.selections, runs))
