"""Count-based models of the probability of cooperating in a given situation.

A situation encodes the match history as a small integer. Training is therefore a single
aggregation over all training moves, with a small and deterministic result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.measures import sums
from dyadlake.learning.holdout import is_held_out
from dyadlake.operators.history import HistoryColumns, with_past
from dyadlake.operators.skew import join_lookup
from dyadlake.schemas import SIDE_KEYS
from dyadlake.sources.scratch import materialize

# Pseudo-count: the weight, in moves, of the coarser estimate used as the prior for a finer one.
PRIOR_MOVES = 2.0

# Grouping keys for estimating the cooperation rate, from coarsest to finest.
_SMOOTHING_LEVELS = (
    ("last_outcome",),
    ("last_outcome", "player"),
    ("last_outcome", "player", "situation"),
)


def _last_outcome(history: HistoryColumns) -> Column:
    """Encode the previous outcome as 1 to 4, or 0 on a side's first row."""
    return F.zeroifnull(history.outcomes(1) + 1)


def _encode_situation(*digits: tuple[Column, int]) -> Column:
    """Encode (value, cardinality) pairs as a single mixed-radix integer."""
    code = F.lit(0)
    for value, cardinality in digits:
        code = code * cardinality + F.zeroifnull(value.cast("int"))
    return code


def _move_counts() -> list[Column]:
    return [
        F.count("*").alias("n_moves"),
        F.expr("count_if(action = 'C') AS n_cooperated"),
    ]


def next_move_model(rounds: DataFrame) -> DataFrame:
    """Predict each held-out move from its player, the last two outcomes and any past defection.

    Each level's cooperation rate is smoothed towards the next coarser level. Situations and
    players unseen in training back off to the finest available estimate.
    """

    def build_features(history: HistoryColumns) -> dict[str, Column]:
        return {
            "last_outcome": _last_outcome(history),
            "situation": _encode_situation(
                (history.outcomes(2) + 1, 17),
                (history.their_defections() > 0, 2),
                (history.own_defections() > 0, 2),
            ),
        }

    training = with_past(rounds.where(~is_held_out()), build_features)
    counts = materialize(training.groupBy(*_SMOOTHING_LEVELS[-1]).agg(*_move_counts()))

    moves = with_past(rounds.where(is_held_out()), build_features).withColumn(
        "p_cooperate", F.lit(0.5)
    )
    smoothed = F.expr(f"""
        (zeroifnull(n_cooperated) + {PRIOR_MOVES}D * p_cooperate)
        / (zeroifnull(n_moves) + {PRIOR_MOVES}D)""")
    for level in _SMOOTHING_LEVELS:
        level_counts = counts.groupBy(*level).agg(*sums("n_moves", "n_cooperated"))
        moves = join_lookup(moves, level_counts, level, "left").withColumn(
            "p_cooperate", smoothed
        )
        moves = moves.drop("n_moves", "n_cooperated")
    return moves.selectExpr(
        *SIDE_KEYS, "round", "player", "action = 'C' AS cooperated", "p_cooperate"
    )


def identify_strategy(rounds: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each held-out side played by a coded strategy, using only its moves.

    Training estimates each strategy's cooperation probability per situation. A side is assigned
    the most probable strategy given its moves, and `confidence` is that posterior probability.
    """

    def build_features(history: HistoryColumns) -> dict[str, Column]:
        opponent_features = (history.theirs(2) == "D", 2), (
            history.their_defections() > 0,
            2,
        )
        return {
            "situation": _encode_situation(
                (_last_outcome(history), 5), *opponent_features
            )
        }

    labels = registry.where("kind = 'coded'").selectExpr("strategy AS player")
    first_player = F.min_by("player", "situation").over(Window.partitionBy(*SIDE_KEYS))
    counts = (
        with_past(rounds, build_features)
        .groupBy(*SIDE_KEYS, "player", "situation")
        .agg(*_move_counts())
    )
    examples = materialize(
        join_lookup(
            counts.withColumn("player", first_player), labels, ["player"], "left_semi"
        )
    )
    return _predict_strategy(
        examples.where(is_held_out()), _compute_log_odds(examples.where(~is_held_out()))
    )


def _compute_log_odds(training: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratios of a C and a D for each situation and strategy.

    The baseline is a 50/50 choice, so a situation unseen for a strategy contributes zero. Every
    side is in situation 0 exactly once, so the strategy's log prior is added there.
    """
    p_cooperate = "(sum(n_cooperated) + 0.5D) / (sum(n_moves) + 1)"
    weights = training.groupBy(F.col("player").alias("label"), "situation").agg(
        F.expr(f"ln(2 * {p_cooperate}) AS per_c"),
        F.expr(f"ln(2 - 2 * {p_cooperate}) AS per_d"),
        F.expr("IF(situation = 0, ln(sum(n_moves)), 0) AS prior"),
    )
    strategies = F.collect_list(F.struct("label", "per_c", "per_d", "prior"))
    return weights.groupBy("situation").agg(strategies.alias("strategies"))


def _predict_strategy(sides: DataFrame, log_odds: DataFrame) -> DataFrame:
    group_keys = [*SIDE_KEYS, "player", "n_rounds"]
    with_n_rounds = sides.withColumn(
        "n_rounds", F.sum("n_moves").over(Window.partitionBy(*SIDE_KEYS))
    )
    log_score = "prior + per_c * n_cooperated + per_d * (n_moves - n_cooperated)"
    ranked = (
        join_lookup(with_n_rounds, log_odds, ["situation"])
        .select("*", F.inline("strategies"))
        .groupBy(*group_keys, "label")
        # Fixed-point sums are order-independent, so identical sides get identical predictions.
        .agg(F.expr(f"-sum(bigint(1e6 * ({log_score}))) / 1e6 AS cost"))
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(F.struct("cost", "label"))).alias("ranking"))
    )
    normalizer = "aggregate(ranking, 0D, (odds, other) -> odds + exp(ranking[0].cost - other.cost))"
    return ranked.selectExpr(
        *group_keys, "ranking[0].label AS predicted", f"1 / {normalizer} AS confidence"
    )
