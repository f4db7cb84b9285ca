"""Constants and column expressions for game actions, payoffs and LLM players."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIONS = ("C", "D")
SLOTS = ("a", "b")

# The player's action followed by the opponent's. An outcome's index is its outcome code.
OUTCOMES = ("CC", "CD", "DC", "DD")

MODEL_PLAYER_PREFIX = "llm_"
FALLBACK_TAG = "[fallback:tit_for_tat]"


class Payoffs(NamedTuple):
    """A player's payoffs for outcomes CC, DC, CD and DD. Field names match the manifest columns."""

    payoff_reward: int
    payoff_temptation: int
    payoff_sucker: int
    payoff_punishment: int


PAYOFF_COLUMNS = Payoffs._fields
CLASSIC_PAYOFFS = Payoffs(3, 5, 0, 1)


def has_valid_actions() -> Column:
    """Return whether both slots' actions are exactly C or D. Never null."""
    return F.expr("(action_a IN ('C', 'D') AND action_b IN ('C', 'D')) IS TRUE")


def is_played() -> Column:
    """Match rows with a round number and two valid actions. Supports Parquet predicate pushdown."""
    return F.expr(
        "round IS NOT NULL AND action_a IN ('C', 'D') AND action_b IN ('C', 'D')"
    )


def is_model_player(name: str) -> Column:
    """Return whether the named column identifies an LLM player. Never null."""
    return F.coalesce(F.col(name).startswith(MODEL_PLAYER_PREFIX), F.lit(False))


def planned_rounds(player_col: str, opponent_col: str) -> Column:
    """Return the manifest's match length, using the shorter one if either player is an LLM."""
    has_model_player = is_model_player(player_col) | is_model_player(opponent_col)
    return F.when(has_model_player, F.col("llm_n_rounds")).otherwise(F.col("n_rounds"))


def outcome_code() -> Column:
    """Return the index in `OUTCOMES` of the row's action pair. Assumes both actions are valid."""
    return F.expr("IF(action = 'D', 2, 0) + IF(opponent_action = 'D', 1, 0)")


def payoff(action_col: str, opponent_action_col: str) -> Column:
    """Return the player's payoff from the row's payoff columns, or null for an invalid action."""
    return F.expr(
        f"""
        CASE WHEN {action_col} = 'C' AND {opponent_action_col} = 'C' THEN payoff_reward
             WHEN {action_col} = 'D' AND {opponent_action_col} = 'C' THEN payoff_temptation
             WHEN {action_col} = 'C' AND {opponent_action_col} = 'D' THEN payoff_sucker
             WHEN {action_col} = 'D' AND {opponent_action_col} = 'D' THEN payoff_punishment END"""
    )


def has_payoffs(payoffs: Payoffs) -> Column:
    """Return whether the row's four payoff columns equal `payoffs`."""
    return F.expr(
        " AND ".join(f"{name} = {value:d}" for name, value in payoffs._asdict().items())
    )


def payoff_regime() -> Column:
    """Classify the row's payoffs by whether they form a valid iterated prisoner's dilemma.

    Valid payoffs satisfy temptation > reward > punishment > sucker. Correctly ordered payoffs are
    labelled 'greed_trap' unless mutual cooperation earns more than alternating exploitation.
    """
    return F.expr("""
        CASE WHEN NOT (payoff_temptation > payoff_reward AND payoff_reward > payoff_punishment
                       AND payoff_punishment > payoff_sucker) THEN 'wrong_order'
             WHEN 2 * CAST(payoff_reward AS DECIMAL(20))
                  > CAST(payoff_temptation AS DECIMAL(20)) + payoff_sucker THEN 'valid'
             ELSE 'greed_trap' END""")


def round_bucket(round_col: str, bucket_size: int) -> Column:
    """Return the first round of the bucket, e.g. 1, 101, 201 for size 100 (-99 for round 0)."""
    return F.expr(
        f"try_cast({round_col} - pmod({round_col} - 1L, {bucket_size:d}) AS INT)"
    )
