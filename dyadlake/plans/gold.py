"""Jobs for cleaned rounds, Gold aggregate tables and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from dyadlake.operators import aggregates, cleaning, quality, scoring
from dyadlake.operators.totals import SCORES
from dyadlake.plans.tables import open_gold, open_table, open_tables


def clean_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and round, dropping malformed rows and later duplicates."""
    return cleaning.clean_rounds(open_table(spark, data_dir, "match_rounds"))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final score, cooperation and outcome for each side of a match."""
    return open_gold(spark, data_dir).results()


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's leaderboard."""
    return open_gold(spark, data_dir)["tournament_summary"]


def matchup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's head-to-head scores and cooperation."""
    return open_gold(spark, data_dir)["matchup_matrix"]


def behavioral_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cooperation and payoff per round bucket (100 rounds by default)."""
    return open_gold(spark, data_dir)["behavioral_drift"]


def forgiveness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's forgiveness and retaliation rates after an opponent's defection."""
    return open_gold(spark, data_dir)["forgiveness_index"]


def cross_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leaderboard rows joined with their run's settings."""
    return open_gold(spark, data_dir)["cross_run_summary"]


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data quality checks on the six Gold tables and return the results."""
    return quality.run_checks(open_gold(spark, data_dir).tables())


def leaderboard_by_last_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leaderboard changes when ranking by last instead of maximum cumulative score."""
    return aggregates.leaderboard_by_last_score(
        open_gold(spark, data_dir).totals([SCORES])
    )


def moves_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live run's leaderboard directly from its unscored moves."""
    moves, manifests = open_tables(spark, data_dir, "move_log", "run_manifests")
    return scoring.leaderboard_from_moves(moves, manifests)
