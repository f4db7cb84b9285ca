"""Population analysis per run: best responses, replicator dynamics and cooperation clusters.

The two iterative jobs use pair totals rather than rounds. Normal-sized runs are hashed into
buckets, each solved in memory by one task. Runs with too many pairs use iterative joins instead.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.measures import ratio_of_sums
from dyadlake.operators.skew import route_by_size
from dyadlake.schemas import RUN_KEYS
from dyadlake.settings import max_broadcast_rows, max_group_rows, require_positive
from dyadlake.sources.scratch import materialize

_PAIR_COLUMNS = ("player", "opponent")


def pair_payoffs(totals: DataFrame) -> DataFrame:
    """Compute the mean payoff per round for each run, player and opponent."""
    return totals.groupBy("run_id", *_PAIR_COLUMNS).agg(
        ratio_of_sums("points", "n_rounds").alias("mean_payoff")
    )


def best_responses(pairs: DataFrame) -> DataFrame:
    """Find the best responses to each opponent per run, and whether they include the opponent."""
    best_payoff = F.max("mean_payoff").over(Window.partitionBy("run_id", "opponent"))
    flagged_pairs = pairs.withColumn("is_best", F.col("mean_payoff") == best_payoff)
    return flagged_pairs.groupBy("run_id", "opponent").agg(
        F.max("mean_payoff").alias("best_payoff"),
        F.expr("sort_array(collect_list(IF(is_best, player, NULL))) AS best_players"),
        F.expr("max(IF(player = opponent, mean_payoff, NULL)) AS self_payoff"),
        F.expr("max(IF(player = opponent, is_best, NULL)) AS is_equilibrium"),
    )


def _solve_runs(
    pairs: DataFrame,
    in_memory: Callable[[pd.DataFrame], pd.DataFrame],
    by_joins: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `in_memory` to hash buckets of whole runs, and `by_joins` to oversized runs."""
    spark = pairs.sparkSession
    n_buckets = (
        pairs.count() // max_group_rows(spark) + spark.sparkContext.defaultParallelism
    )
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(n_buckets))

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        return (
            by_joins(df)
            if split
            else df.groupBy(bucket).applyInPandas(in_memory, schema)
        )

    return route_by_size(
        pairs, RUN_KEYS, build_plan, max_rows=max_broadcast_rows(spark)
    )


def _index_players(pairs: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return a bucket's players sorted by run and name, and each pair's two indices into them."""
    endpoints = [
        pairs[["run_id", c]].set_axis(["run_id", "player"], axis=1)
        for c in _PAIR_COLUMNS
    ]
    by_player = pd.concat(endpoints).groupby(["run_id", "player"])
    player_idx, opponent_idx = np.split(by_player.ngroup().to_numpy(), 2)
    return by_player.size().index.to_frame(index=False), player_idx, opponent_idx


def population_shares(
    pairs: DataFrame, generations: int = 50, every: int = 10
) -> DataFrame:
    """Simulate replicator dynamics per run, reporting player shares at intervals of `every`.

    Shares start equal and grow with fitness: a player's mean payoff against its opponents, weighted
    by their shares. Payoffs are shifted so that each run's minimum is 1. Only pairs logged in both
    directions are included.
    """
    require_positive(every=every)
    snapshot_generations = range(every, generations + 1, every)
    require_positive(reported_generations=len(snapshot_generations))
    pair_window = Window.partitionBy(
        "run_id", F.least(*_PAIR_COLUMNS), F.greatest(*_PAIR_COLUMNS)
    )
    is_mutual = (F.col("player") == F.col("opponent")) | (
        F.count("*").over(pair_window) == 2
    )
    mutual_pairs = pairs.select(
        "run_id", *_PAIR_COLUMNS, "mean_payoff", is_mutual.alias("mutual")
    ).where("mutual")
    return _solve_runs(
        materialize(mutual_pairs.drop("mutual")),
        in_memory=lambda pdf: _evolve_in_memory(pdf, snapshot_generations),
        by_joins=lambda df: _evolve_by_joins(df, snapshot_generations),
        schema="run_id STRING, player STRING, generation INT, share DOUBLE",
    )


def _evolve_in_memory(pairs: pd.DataFrame, snapshot_generations: range) -> pd.DataFrame:
    players, player_idx, opponent_idx = _index_players(pairs)
    run_idx = players.groupby("run_id").ngroup().to_numpy()
    min_payoff = pairs.groupby("run_id")["mean_payoff"].transform("min")
    gain = (pairs["mean_payoff"] - min_payoff + 1).to_numpy()

    shares = 1 / np.bincount(run_idx)[run_idx]
    snapshots = []
    for generation in range(1, snapshot_generations[-1] + 1):
        weight = shares[opponent_idx]
        scaled = shares * (
            np.bincount(player_idx, gain * weight) / np.bincount(player_idx, weight)
        )
        shares = scaled / np.bincount(run_idx, scaled)[run_idx]
        if generation in snapshot_generations:
            snapshots.append(players.assign(generation=generation, share=shares))
    return pd.concat(snapshots)


def _evolve_by_joins(pairs: DataFrame, snapshot_generations: range) -> DataFrame:
    keys = ["run_id", "player"]
    min_payoffs = pairs.groupBy("run_id").agg(F.min("mean_payoff").alias("lowest"))
    gain = F.expr("mean_payoff - lowest + 1 AS gain")
    gains = materialize(
        pairs.join(min_payoffs, "run_id").select(*keys, "opponent", gain)
    )
    normalised_share = F.expr("grown / sum(grown) OVER (PARTITION BY run_id) AS share")
    players = gains.select(*keys).distinct().withColumn("grown", F.lit(1))

    shares = players.select(*keys, normalised_share)
    snapshots = []
    for generation in range(1, snapshot_generations[-1] + 1):
        joined = gains.join(
            shares.withColumnRenamed("player", "opponent"), ["run_id", "opponent"]
        )
        fitness = joined.groupBy(*keys).agg(
            F.expr("sum(gain * share) / sum(share) AS fitness")
        )
        scaled = fitness.join(shares, keys).withColumn(
            "grown", F.expr("share * fitness")
        )
        shares = materialize(scaled.select(*keys, normalised_share))
        if generation in snapshot_generations:
            snapshots.append(
                shares.selectExpr(*keys, f"{generation} AS generation", "share")
            )
    return reduce(DataFrame.union, snapshots)


def cooperation_clubs(totals: DataFrame, min_percent: int = 90) -> DataFrame:
    """Find the connected components (clubs) of each run's mutual cooperation graph.

    Two players share an edge if both cooperate in at least `min_percent` of their rounds. Each
    component is labelled with its minimum player name; an isolated player is its own component.
    """
    by_pair = totals.groupBy(
        "run_id",
        F.least(*_PAIR_COLUMNS).alias("player"),
        F.greatest(*_PAIR_COLUMNS).alias("opponent"),
    )
    is_edge = F.expr(
        f"100 * sum(n_mutual_cooperation) >= {min_percent:d} * sum(n_rounds) AS close"
    )
    # Add a self-loop for every player so that isolated players stay in the graph.
    edges_expr = """inline(array(
        struct(player, player AS opponent, true AS close),
        struct(opponent AS player, opponent, true AS close),
        struct(player, opponent, close),
        struct(opponent AS player, player AS opponent, close)))"""
    links = (
        by_pair.agg(is_edge)
        .selectExpr("run_id", edges_expr)
        .where("close")
        .drop("close")
    )
    links = materialize(links.distinct())

    schema = "run_id STRING, player STRING, club STRING"
    components = _solve_runs(links, _find_clubs_in_memory, _find_clubs_by_joins, schema)
    degrees = links.groupBy("run_id", "player").agg(F.expr("count(*) - 1 AS n_links"))
    members = components.join(degrees, ["run_id", "player"])
    component_size = (
        F.count("*").over(Window.partitionBy("run_id", "club")).alias("club_size")
    )
    return members.select("run_id", "player", "club", component_size, "n_links")


def _find_clubs_in_memory(links: pd.DataFrame) -> pd.DataFrame:
    players, player_idx, opponent_idx = _index_players(links)
    labels = np.arange(len(players))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        np.minimum.at(labels, prev_labels[player_idx], prev_labels[opponent_idx])
        labels = labels[labels]
    return players.assign(club=players["player"].to_numpy()[labels])


def _find_clubs_by_joins(links: DataFrame) -> DataFrame:
    """Find connected components by min-label hooking and pointer jumping until convergence."""
    labels = links.where("player = opponent").selectExpr(
        "run_id", "player", "player AS club"
    )
    while True:
        neighbours = labels.toDF("run_id", "opponent", "their_club")
        labelled = links.join(labels, ["run_id", "player"]).join(
            neighbours, ["run_id", "opponent"]
        )
        candidates = labels.union(labelled.select("run_id", "club", "their_club"))
        parents = candidates.groupBy("run_id", "player").agg(
            F.min("club").alias("parent")
        )
        grandparents = parents.join(
            parents.toDF("run_id", "parent", "club"), ["run_id", "parent"]
        )
        labels, prev_labels = (
            materialize(grandparents.select("run_id", "player", "club")),
            labels,
        )
        if labels.join(prev_labels, labels.columns, "left_anti").isEmpty():
            return labels
