"""Compare runs to measure the effect of changing a single setting.

Runs are aggregated per player before any window function is applied, so a setting shared by
millions of runs does not create a skewed partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.game import (
    CLASSIC_PAYOFFS,
    MODEL_PLAYER_PREFIX,
    PAYOFF_COLUMNS,
    Payoffs,
    has_payoffs,
    payoff_regime,
)
from dyadlake.functions.measures import column_means, ratio_of_sums

SETTING_COLUMNS = (
    "seed",
    "strategies",
    "n_rounds",
    "llm_n_rounds",
    "ollama_model",
    "include_self_play",
    *PAYOFF_COLUMNS,
)

# Experimental factors and their columns. The seed is excluded because it only creates replicates.
FACTORS = {
    "payoffs": PAYOFF_COLUMNS,
    "roster": ("strategies",),
    "horizon": ("n_rounds", "llm_n_rounds"),
    "self_play": ("include_self_play",),
    "model": ("ollama_model",),
}

# The built-in strategies that defect without being provoked.
AGGRESSORS = ("always_defect", "suspicious_tit_for_tat", "joss", "random")


def one_factor_studies(catalog: DataFrame, min_seeds: int = 3) -> DataFrame:
    """Find groups of runs that differ in exactly one factor, ignoring the seed.

    A study is `replicated` if each of its factor's levels was run with at least `min_seeds` seeds.
    The two model settings do not apply to runs without a model player and are treated as null.
    """
    has_model = F.exists(
        "strategies", lambda name: name.startswith(MODEL_PLAYER_PREFIX)
    )
    model_settings = {
        name: F.when(has_model, F.col(name))
        for name in ("llm_n_rounds", "ollama_model")
    }
    catalog = catalog.withColumns(model_settings)

    def build_factor_struct(factor: str) -> Column:
        fixed_columns = [
            name for name in SETTING_COLUMNS if name not in ("seed", *FACTORS[factor])
        ]
        return F.struct(
            F.lit(factor).alias("factor"),
            F.to_json(F.struct(*FACTORS[factor])).alias("level"),
            F.to_json(F.struct(*fixed_columns)).alias("fixed"),
        )

    run_factors = catalog.select(
        "run_id", "seed", F.inline(F.array(*map(build_factor_struct, FACTORS)))
    )
    levels = run_factors.groupBy("factor", "fixed", "level").agg(
        F.min("run_id").alias("first_run_id"),
        F.count("*").alias("n_runs"),
        F.count_distinct("seed").alias("n_seeds"),
    )
    studies = levels.groupBy("factor", "fixed").agg(
        F.min("first_run_id").alias("group_id"),
        F.count("*").alias("n_levels"),
        F.sum("n_runs").alias("n_runs"),
        F.min("n_seeds").alias("fewest_seeds"),
        (F.min("n_seeds") >= min_seeds).alias("replicated"),
    )
    return studies.where("n_levels >= 2").drop("fixed")


def _fixed_settings_struct(setting: str) -> Column:
    return F.struct(*(name for name in SETTING_COLUMNS if name != setting)).alias(
        "fixed"
    )


def runs_varying(catalog: DataFrame, setting: str) -> DataFrame:
    """Filter the catalog to runs that differ from another run only in `setting`."""
    runs = catalog.select("*", _fixed_settings_struct(setting))
    groups = runs.groupBy("fixed").agg(
        (F.min(setting) < F.max(setting)).alias("varies")
    )
    return runs.join(groups.where("varies"), "fixed", "left_semi").drop("fixed")


def _with_study_settings(
    leaderboard: DataFrame, catalog: DataFrame, setting: str
) -> DataFrame:
    """Join leaderboard rows to the varied `setting` and a `fixed` struct of all other settings."""
    standings = leaderboard.select("run_id", "player", "rank", "avg_score_per_round")
    return standings.join(
        catalog.select("run_id", setting, _fixed_settings_struct(setting)), "run_id"
    )


def _aggregate_by_study(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` per study (runs sharing `fixed`); `group_id` is its minimum run ID."""
    aggregated = df.groupBy("fixed", *keys).agg(
        F.min("run_id").alias("first_run_id"), *aggregates
    )
    group_id = F.min("first_run_id").over(Window.partitionBy("fixed")).alias("group_id")
    return aggregated.select(group_id, "*").drop("fixed", "first_run_id")


def seed_stability(
    leaderboard: DataFrame, catalog: DataFrame, tolerance: int = 2
) -> DataFrame:
    """Compute each player's rank spread across seeds; `stable` if it is at most `tolerance`."""
    player_stats = _aggregate_by_study(
        _with_study_settings(leaderboard, catalog, "seed").where("seed IS NOT NULL"),
        ["player"],
        F.count("*").alias("n_runs"),
        F.count_distinct("seed").alias("n_seeds"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.expr("max(rank) - min(rank) AS rank_spread"),
    )
    return player_stats.where("n_seeds >= 2").withColumn(
        "stable", F.col("rank_spread") <= tolerance
    )


def horizon_sweep(leaderboard: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each player's score per round and rank at each match length.

    Each row also includes the next shorter match length and its score, for comparison.
    """
    horizon_stats = _aggregate_by_study(
        _with_study_settings(leaderboard, catalog, "n_rounds"),
        ["player", "n_rounds"],
        F.count("*").alias("n_runs"),
        *column_means("avg_score_per_round"),
        F.avg("rank").alias("mean_rank"),
    )
    study_window = Window.partitionBy("group_id")
    player_window = Window.partitionBy("group_id", "player").orderBy("n_rounds")
    return (
        horizon_stats.withColumn(
            "varies",
            F.min("n_rounds").over(study_window) < F.max("n_rounds").over(study_window),
        )
        .where("varies")
        .drop("varies")
        .withColumn("shorter_n_rounds", F.lag("n_rounds").over(player_window))
        .withColumn(
            "shorter_score_per_round", F.lag("avg_score_per_round").over(player_window)
        )
    )


def self_play_effect(leaderboard: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare score per round and rank with and without self-play, for players that have both."""
    arms = {"with": "include_self_play", "without": "NOT include_self_play"}
    aggregates = [
        F.expr(f"{aggregate_sql} FILTER (WHERE {condition}) AS {name}_{arm}")
        for name, aggregate_sql in (
            ("n_runs", "count(*)"),
            ("score", "avg(avg_score_per_round)"),
            ("rank", "avg(rank)"),
        )
        for arm, condition in arms.items()
    ]
    player_stats = _aggregate_by_study(
        _with_study_settings(leaderboard, catalog, "include_self_play"),
        ["player"],
        *aggregates,
    )
    return player_stats.where("n_runs_with > 0 AND n_runs_without > 0")


def _behaviour_aggregates() -> list[Column]:
    return [
        *column_means("avg_score_per_round", "coop_rate"),
        ratio_of_sums("forgiveness_events", "betrayal_responses").alias(
            "forgiveness_rate"
        ),
    ]


def payoff_sweep(leaderboard: DataFrame, forgiveness: DataFrame) -> DataFrame:
    """Aggregate first places, score, cooperation and forgiveness by player and payoff matrix."""
    return (
        leaderboard.join(forgiveness, ["run_id", "player"], "left")
        .groupBy(*PAYOFF_COLUMNS, "player", payoff_regime().alias("regime"))
        .agg(
            F.count("*").alias("n_runs"),
            F.expr("count_if(rank = 1) AS n_first"),
            *_behaviour_aggregates(),
        )
    )


def roster_composition(
    leaderboard: DataFrame,
    forgiveness: DataFrame,
    catalog: DataFrame,
    payoffs: Payoffs = CLASSIC_PAYOFFS,
    aggressors: Sequence[str] = AGGRESSORS,
) -> DataFrame:
    """Aggregate each player's behaviour by pool type, for runs with the given `payoffs`.

    A pool is nice if it has no aggressors, hostile if they make up at least half of the roster,
    and mixed otherwise.
    """
    n_aggressors = F.size(
        F.filter("strategies", lambda name: name.isin(list(aggressors)))
    )
    pool_type = (
        F.when(n_aggressors == 0, "nice")
        .when(2 * n_aggressors >= F.size("strategies"), "hostile")
        .otherwise("mixed")
    )
    run_pools = catalog.where(has_payoffs(payoffs)).select(
        "run_id", pool_type.alias("pool")
    )
    return (
        leaderboard.join(run_pools, "run_id")
        .join(forgiveness, ["run_id", "player"], "left")
        .groupBy("player", "pool")
        .agg(F.count("*").alias("n_runs"), *_behaviour_aggregates())
    )


def cooperation_surplus(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the share of the potential gain from cooperation realised in each run.

    `surplus` is 0 at the mutual defection payoff (the single-round equilibrium) and 1 at the
    mutual cooperation payoff. It is null unless mutual cooperation pays more.
    """
    run_stats = totals.groupBy("run_id").agg(
        F.sum("n_rounds").alias("n_moves"),
        ratio_of_sums("n_mutual_cooperation", "n_rounds").alias("mutual_coop_rate"),
        ratio_of_sums("n_mutual_defection", "n_rounds").alias("mutual_defection_rate"),
        ratio_of_sums("points", "n_rounds").alias("avg_payoff"),
    )
    surplus = F.expr(
        """IF(payoff_reward > payoff_punishment,
        (avg_payoff - payoff_punishment) / (payoff_reward - payoff_punishment), NULL)"""
    )
    return run_stats.join(catalog, "run_id").select(
        *run_stats.columns, payoff_regime().alias("regime"), surplus.alias("surplus")
    )


def matchup_flips(
    results: DataFrame, catalog: DataFrame, baseline: Payoffs = CLASSIC_PAYOFFS
) -> DataFrame:
    """Compare each matchup's score under other payoff matrices with its score under `baseline`.

    `pays_off` is true if the score per round is at least the mutual cooperation payoff.
    """
    matchup_scores = (
        results.where("final_score IS NOT NULL")
        .join(catalog.select("run_id", *PAYOFF_COLUMNS), "run_id")
        .groupBy("player", "opponent", *PAYOFF_COLUMNS)
        .agg(
            F.count("*").alias("n_sides"),
            ratio_of_sums("final_score", "n_rounds").alias("score_per_round"),
        )
    )
    is_baseline = has_payoffs(baseline)
    matchup_window = Window.partitionBy("player", "opponent")
    baseline_score = F.max(F.when(is_baseline, F.col("score_per_round"))).over(
        matchup_window
    )
    baseline_pays_off = F.col("baseline_score_per_round") >= baseline.payoff_reward
    return (
        matchup_scores.withColumn("baseline_score_per_round", baseline_score)
        .where(~is_baseline & F.col("baseline_score_per_round").isNotNull())
        .withColumn("pays_off", F.col("score_per_round") >= F.col("payoff_reward"))
        .withColumn("flipped", F.col("pays_off") != baseline_pays_off)
    )
