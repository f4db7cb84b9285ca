"""Bradley-Terry ratings: player strengths on a common scale, adjusted for opponent strength.

Games are aggregated to one row per player and opponent, and the strengths stay in a DataFrame.
Players are hash-partitioned into blocks of bounded size. In each iteration, a task maximises the
likelihood for one block, with cross-block games pre-aggregated. The conjugate gradient method then
combines the block updates using joins and aggregations. Only a few scalars per iteration are
collected to the driver.
"""

from collections.abc import Callable
from math import ceil, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.measures import sums
from dyadlake.settings import max_broadcast_rows
from dyadlake.sources.scratch import materialize

TOLERANCE = 1e-10
MAX_STEPS = 500

_WIN_PROBABILITY_SQL = "(0.5 + 0.5 * tanh(({}) / 2))"
_VARIANCE_SQL = "(0.25 / pow(cosh(({}) / 2), 2))"


def strategy_ratings(results: DataFrame) -> DataFrame:
    """Return each player's game count, points and Bradley-Terry strength.

    Player i beats player j with probability s(i) / (s(i) + s(j)). Self-play is excluded. As a
    prior, every player gets one extra draw against a player of strength 1, which keeps unbeaten
    players' strengths finite and puts disconnected groups on the same scale.
    """
    games = results.where("player_slot = 'a' AND player != opponent").withColumn(
        "points",
        F.expr("CASE outcome WHEN 'win' THEN 1D WHEN 'draw' THEN 0.5D ELSE 0D END"),
    )
    symmetric_pairs_sql = """inline(array(
        struct(player, opponent, points),
        struct(opponent AS player, player AS opponent, 1 - points AS points)))"""
    pairs = materialize(
        games.selectExpr(symmetric_pairs_sql)
        .groupBy("player", "opponent")
        .agg(F.count("*").alias("n_games"), F.sum("points").alias("points"))
    )
    totals = pairs.groupBy("player").agg(*sums("n_games", "points"))
    return totals.join(
        _fit_log_strengths(pairs).selectExpr("player", "exp(skill) AS strength"),
        "player",
    )


def _fit_log_strengths(pairs: DataFrame) -> DataFrame:
    """Fit log-strengths so that each player's expected points equal its observed points."""
    n_players, n_pairs = pairs.agg(F.count_distinct("player"), F.count("*")).first()
    max_rows = max_broadcast_rows(pairs.sparkSession)
    n_blocks = ceil(max(1, n_players / max_rows, sqrt(n_pairs / max_rows)))
    initial_columns = dict.fromkeys(["skill", "direction", "last_gradient"], F.lit(0.0))
    state = pairs.select("player").distinct().withColumns(initial_columns)
    previous_gain = None
    for _ in range(MAX_STEPS):
        state = materialize(
            state.join(_compute_block_updates(pairs, state, n_blocks), "player")
        )
        max_update, gain, cross_term = state.selectExpr(
            "max(abs(move))", "sum(move * gradient)", "sum(move * last_gradient)"
        ).first()
        # With a single block there are no cross-block games, so the update is exact.
        if n_blocks == 1 or max_update < TOLERANCE:
            return state.selectExpr("player", "skill + move AS skill")
        momentum = max(0, (gain - cross_term) / previous_gain) if previous_gain else 0
        state = state.withColumn(
            "direction", F.col("move") + momentum * F.col("direction")
        )
        skill = F.col("skill") + _step_length(pairs, state) * F.col("direction")
        state = state.withColumns({"skill": skill, "last_gradient": F.col("gradient")})
        state = state.drop("move", "gradient")
        previous_gain = gain
    raise ArithmeticError(f"The ratings did not converge in {MAX_STEPS} passes.")


def _join_player_states(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """Join both players' states, adding the skill gap `lead` and its `change` along `direction`."""
    opponent_state = state.selectExpr(
        "player AS opponent", "skill AS rival", "direction AS turn"
    )
    joined = pairs.join(state, "player").join(opponent_state, "opponent")
    return joined.selectExpr("*", "skill - rival AS lead", "direction - turn AS change")


def _step_length(pairs: DataFrame, state: DataFrame) -> float:
    """Compute the step size along `direction` from one damped Newton step."""
    slope, prior_curvature, max_direction = state.selectExpr(
        "sum(gradient * direction)",
        f"sum({_VARIANCE_SQL.format('skill')} * direction * direction)",
        "max(abs(direction))",
    ).first()
    curvature_sql = (
        f"sum(n_games * {_VARIANCE_SQL.format('lead')} * change * change) / 2"
    )
    (game_curvature,) = (
        _join_player_states(pairs, state).selectExpr(curvature_sql).first()
    )
    step_size = slope / (game_curvature + prior_curvature)
    return step_size * _damping_factor(abs(step_size) * max_direction)


def _damping_factor(max_step: float) -> float:
    """Return a factor that makes Newton's method globally convergent on a logistic likelihood."""
    return log1p(2 * max_step) / (2 * max_step) if max_step else 1.0


def _compute_block_updates(
    pairs: DataFrame, state: DataFrame, n_blocks: int
) -> DataFrame:
    """Compute each player's current `gradient` and the update (`move`) that optimises its block."""
    player_block, opponent_block = (
        F.pmod(F.xxhash64(name), F.lit(n_blocks)) for name in ("player", "opponent")
    )
    in_block_opponent = F.when(player_block == opponent_block, F.col("opponent")).alias(
        "insider"
    )
    links = _join_player_states(pairs, state).groupBy(
        player_block.alias("block"), "player", "skill", in_block_opponent
    )
    links = links.agg(
        *sums("n_games", "points"),
        F.expr(f"sum(n_games * {_WIN_PROBABILITY_SQL.format('lead')}) AS expected"),
        F.expr(f"sum(n_games * {_VARIANCE_SQL.format('lead')}) AS variance"),
    )
    schema = "player STRING, gradient DOUBLE, move DOUBLE"
    return links.groupBy("block").applyInPandas(_solve_block, schema)


def _win_probability(skill_diff: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(skill_diff / 2)


def _variance(skill_diff: np.ndarray) -> np.ndarray:
    return 0.25 / np.cosh(skill_diff / 2) ** 2


def _solve_block(links: pd.DataFrame) -> pd.DataFrame:
    """Solve one block with Newton's method, linearising expected cross-block points in skill."""
    players = links.groupby("player")
    initial_skill, points = (
        players["skill"].first(),
        players["points"].sum().to_numpy() + 0.5,
    )
    names, initial_skill, is_cross_block = (
        initial_skill.index,
        initial_skill.to_numpy(),
        links["insider"].isna(),
    )
    cross_block = links[is_cross_block].set_index("player").reindex(names, fill_value=0)
    cross_expected = cross_block["expected"].to_numpy()
    cross_variance = cross_block["variance"].to_numpy()
    i, j = (
        names.get_indexer(links[column][~is_cross_block])
        for column in ("player", "insider")
    )
    n_games = links["n_games"][~is_cross_block].to_numpy()

    def sum_over_games(values: np.ndarray) -> np.ndarray:
        return np.bincount(i, n_games * values, len(names))

    def compute_newton_step(skill: np.ndarray) -> np.ndarray:
        skill_diff = skill[i] - skill[j]
        diagonal_term = _variance(skill) + cross_variance
        expected = sum_over_games(_win_probability(skill_diff)) + _win_probability(
            skill
        )
        expected += cross_expected + cross_variance * (skill - initial_skill)
        game_variance = _variance(skill_diff)
        return _conjugate_gradients(
            lambda v: sum_over_games(game_variance * (v[i] - v[j])) + diagonal_term * v,
            points - expected,
            sum_over_games(game_variance) + diagonal_term,
        )

    skill = initial_skill
    for _ in range(MAX_STEPS):
        step = compute_newton_step(skill)
        max_step = np.abs(step).max()
        skill = skill + step * _damping_factor(max_step)
        if max_step < TOLERANCE:
            break
    gradient = (
        points - players["expected"].sum().to_numpy() - _win_probability(initial_skill)
    )
    return pd.DataFrame(
        {"player": names, "gradient": gradient, "move": skill - initial_skill}
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for a positive definite matrix, preconditioned by its diagonal."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        if error <= 1e-20 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
