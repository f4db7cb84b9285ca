"""Build the Gold tables. Those that depend on round data aggregate the table from `totals`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.game import is_played
from dyadlake.functions.measures import ratio_of_sums, rank_by
from dyadlake.operators.skew import of_runs
from dyadlake.operators.totals import SCORES, raw_totals
from dyadlake.schemas import GOLD, MATCH_KEYS, SIDE_KEYS, column_types
from dyadlake.sources.scratch import materialize


def match_finals(totals: DataFrame) -> DataFrame:
    """Aggregate to one row per side, keeping only matches that have both sides.

    Player and opponent names are taken from the side's first round.
    """
    sides = totals.groupBy(*SIDE_KEYS).agg(
        F.min_by("player", "first_round").alias("player"),
        F.min_by("opponent", "first_round").alias("opponent"),
        F.sum("n_rounds").alias("n_rounds"),
        F.max("greatest_score").alias("greatest_score"),
        F.max_by("last_score", "last_scored_round").alias("last_score"),
        ratio_of_sums("n_cooperated", "n_rounds").alias("coop_rate"),
    )
    n_sides = F.count("*").over(Window.partitionBy(*MATCH_KEYS))
    return sides.withColumn("n_sides", n_sides).where("n_sides = 2").drop("n_sides")


def match_results(totals: DataFrame, final: str = "greatest") -> DataFrame:
    """Return each side's final score, its opponent's score and the outcome (win, loss or draw).

    By convention the final score is the `greatest` running score. With negative payoffs this
    overstates a side that kept losing points; `final="last"` uses the last running score instead.
    """
    if final not in ("greatest", "last"):
        raise ValueError(f"final must be 'greatest' or 'last', got {final!r}")
    score_a, score_b = (
        F.expr(f"max(IF(player_slot = '{slot}', final_score, NULL))").over(
            Window.partitionBy(*MATCH_KEYS)
        )
        for slot in ("a", "b")
    )
    opponent_score = F.when(F.col("player_slot") == "a", score_b).otherwise(score_a)
    sides = match_finals(totals).withColumnRenamed(f"{final}_score", "final_score")
    return sides.withColumn("opponent_final_score", opponent_score).selectExpr(
        *SIDE_KEYS,
        "player",
        "opponent",
        "n_rounds",
        "final_score",
        "opponent_final_score",
        "coop_rate",
        """CASE WHEN final_score > opponent_final_score THEN 'win'
                WHEN final_score < opponent_final_score THEN 'loss'
                ELSE 'draw' END AS outcome""",
    )


def tournament_summary(results: DataFrame) -> DataFrame:
    """Each run's leaderboard. Rates are means over sides, so a long match weighs no more."""
    players = results.groupBy("run_id", "player").agg(
        F.count("*").alias("n_matches"),
        F.sum("final_score").alias("total_score"),
        F.expr("avg(final_score / n_rounds) AS avg_score_per_round"),
        F.avg("coop_rate").alias("coop_rate"),
        F.expr("count_if(outcome = 'win') AS wins"),
        F.expr("count_if(outcome = 'loss') AS losses"),
        F.expr("count_if(outcome = 'draw') AS draws"),
    )
    return players.withColumns(
        {
            "win_loss_ratio": F.try_divide("wins", "losses"),
            "rank": rank_by("total_score", "run_id"),
        }
    )


def leaderboard(rounds: DataFrame) -> DataFrame:
    """`tournament_summary` straight from raw rounds."""
    return tournament_summary(match_results(raw_totals(rounds, [SCORES])))


def matchup_matrix(results: DataFrame) -> DataFrame:
    """Compute mean scores and cooperation per run and pairing, from both players' perspectives."""
    return results.groupBy("run_id", "player", "opponent").agg(
        F.count("*").alias("n_matches"),
        F.avg("final_score").alias("player_score"),
        F.avg("opponent_final_score").alias("opponent_score"),
        F.avg("coop_rate").alias("player_coop_rate"),
    )


def behavioral_drift(totals: DataFrame) -> DataFrame:
    """Aggregate cooperation and payoff by run, player and round bucket, across all matches."""
    return totals.groupBy("run_id", "player", "round_bucket").agg(
        ratio_of_sums("n_cooperated", "n_rounds").alias("coop_rate"),
        ratio_of_sums("n_mutual_cooperation", "n_rounds").alias("mutual_coop_rate"),
        ratio_of_sums("points", "n_rounds").alias("avg_payoff"),
        F.sum("n_rounds").alias("n_observations"),
    )


def forgiveness_index(totals: DataFrame) -> DataFrame:
    """Aggregate responses to defection by run and player. The rate is null if there were none."""
    return totals.groupBy("run_id", "player").agg(
        F.sum("n_forgave").alias("forgiveness_events"),
        F.sum("n_retaliated").alias("retaliation_events"),
        F.expr("sum(n_forgave + n_retaliated) AS betrayal_responses"),
        F.expr(
            "try_divide(sum(n_forgave), sum(n_forgave + n_retaliated)) AS forgiveness_rate"
        ),
    )


def run_catalog(manifests: DataFrame) -> DataFrame:
    """Return the catalog of runs and their settings."""
    return manifests.select(*column_types(GOLD["run_catalog"]))


def cross_run_summary(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join leaderboard rows to their run's main settings, dropping runs without a manifest."""
    settings = catalog.drop("n_matches")
    return summary.join(settings, "run_id").select(
        *column_types(GOLD["cross_run_summary"])
    )


def build_gold_tables(
    totals: DataFrame, manifests: DataFrame, *, separately: bool = False
) -> dict[str, DataFrame]:
    """Return all six Gold tables by name. Five read `totals`, so materialize it first.

    Set `separately` when the tables are computed by separate jobs. These cannot reuse each other's
    shuffles, so the match results and leaderboards that several tables need are materialized.
    """
    results = match_results(totals)
    if separately:
        results = materialize(results)
    summary = tournament_summary(results)
    if separately:
        summary = materialize(summary)
    catalog = run_catalog(manifests)
    return {
        "tournament_summary": summary,
        "matchup_matrix": matchup_matrix(results),
        "behavioral_drift": behavioral_drift(totals),
        "forgiveness_index": forgiveness_index(totals),
        "run_catalog": catalog,
        "cross_run_summary": cross_run_summary(summary, catalog),
    }


def leaderboard_by_last_score(totals: DataFrame) -> DataFrame:
    """Compare each run's player rankings by greatest running score and by last running score."""
    players = match_finals(totals).groupBy("run_id", "player")
    scores = players.agg(
        F.sum("greatest_score").alias("total_by_max"),
        F.sum("last_score").alias("total_by_last"),
    )
    ranks = {
        f"rank_by_{agg}": rank_by(f"total_by_{agg}", "run_id")
        for agg in ("max", "last")
    }
    rank_changed = F.col("rank_by_max") != F.col("rank_by_last")
    return scores.withColumns(ranks).withColumn("rank_changed", rank_changed)


def runs_with_results(catalog: DataFrame, rounds: DataFrame) -> DataFrame:
    """Filter the catalog to runs that have a leaderboard, without computing the leaderboards."""
    matches = rounds.where(is_played()).groupBy(*MATCH_KEYS)
    sides = matches.agg(
        F.expr("count(payoff_a) > 0 AND count(payoff_b) > 0 AS has_both_sides")
    )
    return of_runs(
        catalog, materialize(sides.where("has_both_sides").select("run_id").distinct())
    )
