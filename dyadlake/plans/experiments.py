"""Jobs that measure the effect of varying a single setting across runs."""

from pyspark.sql import DataFrame, SparkSession

from dyadlake.functions.game import CLASSIC_PAYOFFS, has_payoffs
from dyadlake.operators import experiments, scoring
from dyadlake.operators.totals import POINTS
from dyadlake.plans.tables import open_gold, open_table
from dyadlake.sources.scratch import materialize


def _load_study_inputs(
    spark: SparkSession, data_dir: str, setting: str
) -> tuple[DataFrame, DataFrame]:
    """Load the leaderboards and catalog, filtered to runs whose group varies `setting`."""
    gold = open_gold(spark, data_dir)
    catalog = materialize(experiments.runs_varying(gold["run_catalog"], setting))
    return gold.of_runs(catalog)["cross_run_summary"], catalog


def one_factor_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run groups that differ in exactly one factor and check if they have enough seeds."""
    return experiments.one_factor_studies(open_table(spark, data_dir, "run_manifests"))


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank variation across runs that differ only by seed."""
    return experiments.seed_stability(*_load_study_inputs(spark, data_dir, "seed"))


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores and ranks across runs that differ only in match length."""
    return experiments.horizon_sweep(*_load_study_inputs(spark, data_dir, "n_rounds"))


def self_play_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores and ranks across runs that differ only in whether self-play is enabled."""
    return experiments.self_play_effect(
        *_load_study_inputs(spark, data_dir, "include_self_play")
    )


def payoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's results and behaviour across all payoff matrices played."""
    gold = open_gold(spark, data_dir).tables()
    return experiments.payoff_sweep(
        gold["cross_run_summary"], gold["forgiveness_index"]
    )


def roster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's behaviour in nice, mixed and hostile rosters under classic payoffs."""
    gold = open_gold(spark, data_dir).where(has_payoffs(CLASSIC_PAYOFFS)).tables()
    return experiments.roster_composition(
        gold["cross_run_summary"], gold["forgiveness_index"], gold["run_catalog"]
    )


def cooperation_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's payoff against the mutual defection and mutual cooperation baselines."""
    gold = open_gold(spark, data_dir)
    return experiments.cooperation_surplus(gold.totals([POINTS]), gold["run_catalog"])


def matchup_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matchups that switch between profitable and unprofitable under different payoffs."""
    gold = open_gold(spark, data_dir)
    return experiments.matchup_flips(gold.results(), gold["run_catalog"])


def rescore_payoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's ranking by scoring the same moves with alternative payoffs."""
    return scoring.rescore(open_gold(spark, data_dir).totals())
