"""Dashboard-style queries for finding runs and viewing their results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.concurrency import run_concurrently
from dyadlake.functions import game
from dyadlake.operators import aggregates, browsing, schedule
from dyadlake.operators.policies import CODED_RULES
from dyadlake.plans.tables import GoldSource, open_gold, open_table
from dyadlake.schemas import empty_dataframe
from dyadlake.sources.scratch import materialize

CLASSIC_TEMPTATION = "payoff_temptation = 5"

_SCORE_COLUMNS = ("total_score", "avg_score_per_round", "coop_rate")


def _open_gold_for_runs(
    spark: SparkSession, data_dir: str, run_ids: Sequence[str] | None
) -> GoldSource:
    gold = open_gold(spark, data_dir)
    return gold if run_ids is None else gold.where(F.col("run_id").isin(list(run_ids)))


def expected_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected matches for each run."""
    return schedule.expected_pairings(open_table(spark, data_dir, "run_manifests"))


def payoff_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run by whether its payoffs form an iterated prisoner's dilemma."""
    manifests = open_table(spark, data_dir, "run_manifests")
    return manifests.select(
        "run_id", *game.PAYOFF_COLUMNS, game.payoff_regime().alias("regime")
    )


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable labels for every run."""
    return browsing.run_labels(open_table(spark, data_dir, "run_manifests"))


def runs_matching(
    spark: SparkSession,
    data_dir: str,
    condition: str = "payoff_temptation IN (5, 10) AND n_rounds = 2000",
    table: str = "cross_run_summary",
) -> DataFrame:
    """Return a Gold table's rows for runs whose settings match `condition`, in display order."""
    df = open_gold(spark, data_dir).where(condition)[table]
    if table == "cross_run_summary":
        setting_cols = ["created_at", "seed", "payoff_temptation"]
        df = df.select("run_id", "player", *setting_cols, "rank", *_SCORE_COLUMNS)
    return browsing.ordered_gold(df, table)


def ordered_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Gold row's keys and its position in its table's display order."""
    tables = open_gold(spark, data_dir).tables()

    def order_table(name: str) -> DataFrame:
        return browsing.ordered_gold(tables[name], name).withColumn(
            "table_name", F.lit(name)
        )

    result = empty_dataframe(
        spark,
        """table_name STRING, position BIGINT, run_id STRING, player STRING, opponent STRING,
        round_bucket INT""",
    )
    for df in run_concurrently(spark, order_table, tables):
        result = result.unionByName(df, allowMissingColumns=True).select(
            *result.columns
        )
    return result


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct players observed in each run."""
    return browsing.distinct_players(open_gold(spark, data_dir).totals())


def latest_run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest leaderboard overall and the latest with the classic temptation payoff."""
    gold = open_gold(spark, data_dir)
    scopes = {"any": "true", "classic": CLASSIC_TEMPTATION}
    latest_runs = materialize(browsing.latest_runs(gold.runs_with_results(), scopes))
    summary = gold.of_runs(latest_runs.select("run_id").distinct())[
        "tournament_summary"
    ]
    columns = [
        *latest_runs.columns,
        "player",
        "rank",
        *_SCORE_COLUMNS,
        "wins",
        "losses",
        "draws",
    ]
    return summary.join(latest_runs, "run_id").select(*columns)


def slice_gold(
    spark: SparkSession,
    data_dir: str,
    condition: str = CLASSIC_TEMPTATION,
    players: Sequence[str] | None = ("grim_trigger", "joss", "tit_for_tat"),
    table: str = "behavioral_drift",
) -> DataFrame:
    """Filter a Gold table to the given `players` in runs whose settings match `condition`."""
    return browsing.slice_gold(
        open_gold(spark, data_dir).where(condition)[table], players=players
    )


def forgiveness_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's forgiveness index with its score and rank."""
    gold = open_gold(spark, data_dir).tables()
    return browsing.forgiveness_vs_score(
        gold["forgiveness_index"], gold["tournament_summary"]
    )


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    run_ids: Sequence[str] | None = None,
    metrics: Sequence[str] = browsing.RUN_METRICS,
) -> DataFrame:
    """Compare each player's rank, scores and cooperation across runs."""
    gold = _open_gold_for_runs(spark, data_dir, run_ids)
    return browsing.compare_runs(
        gold["cross_run_summary"], gold["run_catalog"], run_ids, metrics
    )


def ranked_matchup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's full head-to-head score matrix in leaderboard order."""
    results = materialize(open_gold(spark, data_dir).results())
    matchups = aggregates.matchup_matrix(results)
    summary = aggregates.tournament_summary(results)
    return browsing.ranked_matchup_grid(matchups, summary)


def matchup_pivot(
    spark: SparkSession, data_dir: str, opponents: Sequence[str] = tuple(CODED_RULES)
) -> DataFrame:
    """Pivot score and cooperation by opponent. `opponents` defaults to the coded strategies."""
    return browsing.matchup_pivot(
        open_gold(spark, data_dir)["matchup_matrix"], opponents
    )


def rank_pivot(
    spark: SparkSession, data_dir: str, run_ids: Sequence[str] | None = None
) -> DataFrame:
    """Pivot each player's ranks by `run_ids`, or return labelled lists for all runs if omitted."""
    summary = _open_gold_for_runs(spark, data_dir, run_ids)["cross_run_summary"]
    return (
        browsing.rank_lists(summary)
        if run_ids is None
        else browsing.rank_pivot(summary, run_ids)
    )


def mean_rank_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players ordered by mean rank."""
    return browsing.mean_rank_order(open_gold(spark, data_dir)["cross_run_summary"])


def podium(
    spark: SparkSession,
    data_dir: str,
    places: int = 3,
    condition: str = "n_rounds = 2000 AND seed = 42",
) -> DataFrame:
    """Return the top-ranked players in runs matching `condition`, ordered by temptation payoff."""
    filtered_gold = open_gold(spark, data_dir).where(condition)
    return browsing.podium(filtered_gold["cross_run_summary"], places)
