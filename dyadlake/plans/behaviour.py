"""Jobs that analyze player behaviour and population dynamics."""

from pyspark.sql import DataFrame, SparkSession

from dyadlake.operators import behaviour, ecology, history
from dyadlake.operators.totals import POINTS
from dyadlake.plans.tables import open_gold, open_table


def _open_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "match_rounds")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ecology.pair_payoffs(open_gold(spark, data_dir).totals([POINTS]))


def history_features(
    spark: SparkSession, data_dir: str, recent_moves: int = history.RECENT_MOVES
) -> DataFrame:
    """Build features from the history available to each player before each move."""
    return history.history_features(_open_rounds(spark, data_dir), recent_moves)


def strategy_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how nice, retaliatory and conciliatory each player's strategy is."""
    return behaviour.strategy_traits(_open_rounds(spark, data_dir))


def memory_one_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cooperation rate conditional on the previous round's outcome."""
    return behaviour.memory_one_profile(_open_rounds(spark, data_dir))


def echo_feuds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of alternating retaliation between two players."""
    return behaviour.echo_feuds(_open_rounds(spark, data_dir))


def defection_lock_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sides that switched to permanent defection and when they switched."""
    return behaviour.defection_lock_in(_open_rounds(spark, data_dir))


def betrayal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each player's rate and speed of recovery to mutual cooperation after a betrayal."""
    return behaviour.betrayal_recovery(_open_rounds(spark, data_dir))


def endgame_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each player's cooperation declines near the scheduled end of a match."""
    manifests = open_table(spark, data_dir, "run_manifests")
    return behaviour.endgame_effect(_open_rounds(spark, data_dir), manifests)


def drift_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the round with the largest change in cooperation for each side."""
    return behaviour.drift_change_points(_open_rounds(spark, data_dir))


def approx_distinct_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ten-round histories per player."""
    return behaviour.distinct_histories(_open_rounds(spark, data_dir))


def frequent_move_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent six-round patterns in each player's matches."""
    return behaviour.frequent_move_patterns(_open_rounds(spark, data_dir))


def best_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the opponent with the highest payoff against each player in a run."""
    return ecology.best_responses(_pairs(spark, data_dir))


def population_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how the population share of each player in a run would grow or decline."""
    return ecology.population_shares(_pairs(spark, data_dir))


def cooperation_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players connected by sustained mutual cooperation in each run."""
    return ecology.cooperation_clubs(open_gold(spark, data_dir).totals())
