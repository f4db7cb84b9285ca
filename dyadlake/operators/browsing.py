"""Analyst-facing queries over Gold tables: labels, filters, sort orders, grids and pivots."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions import labels
from dyadlake.operators.positions import player_grid, with_position
from dyadlake.operators.skew import of_runs

RUN_METRICS = ("rank", "avg_score_per_round", "coop_rate", "total_score")
MATCHUP_METRICS = ("player_score", "player_coop_rate")
CHRONOLOGICAL_ORDER = ("created_at", "run_id")


def run_labels(catalog: DataFrame) -> DataFrame:
    """Return each run's roster size, roster text, and long and short labels."""
    return catalog.select(
        "run_id",
        F.size("strategies").alias("n_players"),
        labels.roster_text().alias("roster_text"),
        labels.long_label().alias("long_label"),
        labels.short_label().alias("short_label"),
    )


def runs_matching(
    table: DataFrame, catalog: DataFrame, condition: Column | str
) -> DataFrame:
    """Filter `table` to the runs whose catalog row satisfies `condition`."""
    return of_runs(table, catalog.where(condition))


def slice_gold(
    table: DataFrame,
    runs: DataFrame | Sequence[str] | None = None,
    players: Sequence[str] | None = None,
) -> DataFrame:
    """Filter `table` by player and run. `runs` can be run ids or catalog rows."""
    if players is not None:
        table = table.where(F.col("player").isin(list(players)))
    if isinstance(runs, DataFrame):
        return of_runs(table, runs)
    return table if runs is None else table.where(F.col("run_id").isin(list(runs)))


def presentation_order(table_name: str) -> list[str | Column]:
    """Return the sort keys used to display a Gold table."""
    return {
        "tournament_summary": ["run_id", "rank", "player"],
        "matchup_matrix": ["run_id", "player", "opponent"],
        "behavioral_drift": ["run_id", "player", "round_bucket"],
        "forgiveness_index": [
            "run_id",
            F.desc_nulls_last("forgiveness_rate"),
            "player",
        ],
        "run_catalog": [*CHRONOLOGICAL_ORDER],
        "cross_run_summary": ["player", *CHRONOLOGICAL_ORDER],
    }[table_name]


def ordered_gold(table: DataFrame, table_name: str) -> DataFrame:
    """Add a `position` column numbering a Gold table's rows in presentation order."""
    return with_position(table, presentation_order(table_name))


def distinct_players(table: DataFrame) -> DataFrame:
    """Return the sorted list and count of distinct players for each run in `table`."""
    by_run = table.select("run_id", "player").distinct().groupBy("run_id")
    rosters = by_run.agg(F.sort_array(F.collect_list("player")).alias("players"))
    return rosters.withColumn("n_players", F.size("players"))


def latest_run(catalog: DataFrame, condition: Column | str = "true") -> DataFrame:
    """Return the latest catalog row satisfying `condition`, breaking ties by highest run id."""
    return catalog.where(condition).orderBy(*map(F.desc, CHRONOLOGICAL_ORDER)).limit(1)


def latest_runs(catalog: DataFrame, scopes: Mapping[str, Column | str]) -> DataFrame:
    """Return the latest run for each named condition, with the name in a `scope` column."""
    latest_per_scope = [
        latest_run(catalog, condition).select(
            F.lit(scope).alias("scope"), "run_id", "created_at"
        )
        for scope, condition in scopes.items()
    ]
    return reduce(DataFrame.unionByName, latest_per_scope)


def forgiveness_vs_score(forgiveness: DataFrame, summary: DataFrame) -> DataFrame:
    """Join each player's forgiveness metrics to its score and rank in the same run."""
    return forgiveness.join(summary, ["run_id", "player"]).select(
        "run_id",
        "player",
        "betrayal_responses",
        "forgiveness_rate",
        "total_score",
        "avg_score_per_round",
        "rank",
    )


def compare_runs(
    cross_run: DataFrame,
    catalog: DataFrame,
    runs: DataFrame | Sequence[str] | None = None,
    metrics: Sequence[str] = RUN_METRICS,
) -> DataFrame:
    """Build a labelled time series per player and metric; `step` numbers the player's runs."""
    df = with_position(
        slice_gold(cross_run, runs), CHRONOLOGICAL_ORDER, "step", within=["player"]
    )
    labelled = df.join(
        catalog.select("run_id", labels.long_label().alias("label")), "run_id"
    )
    id_cols = ["run_id", "label", "created_at", "step"]
    value_cols = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    series = labelled.unpivot(["player", *id_cols], value_cols, "metric", "value")
    return series.select("player", "metric", *id_cols, "value")


def ranked_matchup_grid(matchups: DataFrame, summary: DataFrame) -> DataFrame:
    """Build each run's full score matrix in leaderboard order. Unplayed pairs have a null score."""
    run_window = Window.partitionBy("run_id")
    players = summary.select(
        "run_id",
        "player",
        F.row_number().over(run_window.orderBy("rank", "player")).alias("position"),
        F.count("*").over(run_window).cast("int").alias("n_players"),
    )
    join_keys = ["run_id", "player", "opponent"]
    return (
        player_grid(players, within=["run_id"])
        .join(matchups, join_keys, "left")
        .withColumn("played", F.col("n_matches").isNotNull())
        .select(*join_keys, "row_position", "column_position", "played", "player_score")
    )


def matchup_pivot(
    matchups: DataFrame,
    opponents: Sequence[str],
    metrics: Sequence[str] = MATCHUP_METRICS,
) -> DataFrame:
    """Pivot to one row per run, player and metric, with a `vs_` column for each of `opponents`.

    `vs_others` averages the remaining opponents, so the output schema does not depend on the data.
    """
    unpivoted = matchups.unpivot(
        ["run_id", "player", "opponent"], list(metrics), "metric", "value"
    )
    opponent = F.col("opponent")
    conditions = {f"vs_{name}": opponent == name for name in opponents}
    conditions["vs_others"] = ~opponent.isin(list(opponents))
    return unpivoted.groupBy("run_id", "player", "metric").agg(
        *(
            F.avg(F.when(cond, F.col("value"))).alias(name)
            for name, cond in conditions.items()
        )
    )


def rank_lists(cross_run: DataFrame) -> DataFrame:
    """Collect each player's run labels and ranks into chronologically ordered arrays.

    Row size grows with the player's run count. For millions of runs, filter `cross_run` first or
    use `compare_runs`, which returns the same ranks in long format.
    """
    entry = F.struct(*CHRONOLOGICAL_ORDER, labels.short_label().alias("label"), "rank")
    players = cross_run.groupBy("player").agg(
        F.sort_array(F.collect_list(entry)).alias("cells")
    )
    return players.selectExpr(
        "player",
        "bigint(size(cells)) AS n_runs",
        "cells.label AS labels",
        "cells.rank AS ranks",
    )


def rank_pivot(cross_run: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Pivot ranks to one row per player and one column per requested run that has a leaderboard.

    Columns are named by short label, with the run id appended to disambiguate duplicate labels.
    """
    filtered = slice_gold(cross_run, run_ids)
    label_by_id = dict(
        filtered.select("run_id", labels.short_label()).distinct().collect()
    )
    ranked_ids = [run_id for run_id in dict.fromkeys(run_ids) if run_id in label_by_id]
    if not ranked_ids:
        return filtered.select("player")
    all_labels = list(label_by_id.values())
    column_names = [
        (
            label_by_id[run]
            if all_labels.count(label_by_id[run]) == 1
            else f"{label_by_id[run]} {run}"
        )
        for run in ranked_ids
    ]
    pivoted = filtered.groupBy("player").pivot("run_id", ranked_ids).agg(F.min("rank"))
    return pivoted.toDF("player", *column_names)


def mean_rank_order(cross_run: DataFrame) -> DataFrame:
    """Assign each player a `position` based on its mean rank across the runs it entered."""
    players = cross_run.groupBy("player").agg(
        F.count("*").alias("n_runs"), F.avg("rank").alias("mean_rank")
    )
    return with_position(players, ["mean_rank", "player"])


def podium(
    cross_run: DataFrame, top_n: int = 3, condition: Column | str = "true"
) -> DataFrame:
    """Return each matching run's `top_n` ranks, including ties, numbered by temptation payoff."""
    top_ranked = cross_run.where(condition).where(F.col("rank") <= top_n)
    projected = top_ranked.select(
        "run_id",
        "player",
        "payoff_temptation",
        "payoff_reward",
        "rank",
        "avg_score_per_round",
    )
    return with_position(projected, ["payoff_temptation", "rank", "run_id", "player"])
