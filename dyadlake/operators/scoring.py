"""Scoring move logs, auditing logged scores and rescoring under alternative payoffs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.game import (
    CLASSIC_PAYOFFS,
    PAYOFF_COLUMNS,
    SLOTS,
    Payoffs,
    has_valid_actions,
    payoff,
)
from dyadlake.functions.measures import rank_by
from dyadlake.operators import aggregates
from dyadlake.operators.cleaning import map_matches, unpivot_player_slots
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.skew import join_runs, route_by_size
from dyadlake.operators.spans import MOVE_COLUMNS, map_spans, explode_spans
from dyadlake.schemas import MATCH_KEYS, ROUNDS, SIDE_KEYS, conform_to_schema

# Payoff scenarios to compare, each given as (reward, temptation, sucker, punishment).
SCENARIOS = {
    "baseline": CLASSIC_PAYOFFS,
    "gentle": Payoffs(3, 4, 0, 1),
    "high_stakes": Payoffs(6, 10, 0, 1),
    "greed_trap": Payoffs(3, 10, 0, 1),
    "costly_betrayal": Payoffs(3, 5, -2, 1),
    "mild_punishment": Payoffs(3, 5, 0, 2),
}


def with_payoffs(
    df: DataFrame, manifests: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Join each run's four payoff columns onto rows from `log`, dropping runs with no manifest."""
    return join_runs(df, manifests.select("run_id", *PAYOFF_COLUMNS), log=log)


def with_points(moves: DataFrame) -> DataFrame:
    """Replace the payoff columns with each slot's points; both are null if an action is invalid."""
    points = {
        "payoff_a": payoff("action_a", "action_b"),
        "payoff_b": payoff("action_b", "action_a"),
    }
    return moves.withColumns(points).drop(*PAYOFF_COLUMNS)


def with_running_scores(scored_moves: DataFrame, sequences: Sequences) -> DataFrame:
    """Add each slot's cumulative score through the current round, treating null payoffs as zero."""
    running_sums = {
        f"cumulative_{slot}": F.zeroifnull(f"payoff_{slot}") for slot in SLOTS
    }
    return sequences.scan(scored_moves, Scan(sums=running_sums))


def score_moves(moves: DataFrame, manifests: DataFrame) -> DataFrame:
    """Convert an unscored move log into Bronze rounds, with one row per match and round.

    Each round is deduplicated to its first valid row. If all of its rows are malformed, the first
    is kept with null payoffs, so that Bronze still records what was received.
    """

    def deduplicate_and_score(df: DataFrame, split: bool) -> DataFrame:
        sequences = Sequences(MATCH_KEYS, ["round"], split)
        flagged_moves = df.where("round IS NOT NULL").withColumn(
            "garbled", ~has_valid_actions()
        )
        scored_moves = with_points(with_payoffs(flagged_moves, manifests))
        return with_running_scores(
            sequences.keep_first(scored_moves, "garbled", "move_seq"), sequences
        )

    rounds = route_by_size(moves, MATCH_KEYS, deduplicate_and_score)
    return conform_to_schema(rounds.withColumnRenamed("move_seq", "row_seq"), ROUNDS)


def leaderboard_from_moves(moves: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build each run's leaderboard directly from an unscored log, shuffling the moves only once."""

    def score_and_unpivot(clean_moves: DataFrame, sequences: Sequences) -> DataFrame:
        scored_moves = with_points(with_payoffs(clean_moves, manifests, log=moves))
        return unpivot_player_slots(with_running_scores(scored_moves, sequences))

    grouped_by_side = map_matches(moves, score_and_unpivot).groupBy(
        *SIDE_KEYS, "player", "opponent"
    )
    totals = grouped_by_side.agg(
        F.min("round").alias("first_round"),
        F.count("*").alias("n_rounds"),
        F.expr("count_if(action = 'C') AS n_cooperated"),
        F.max("cumulative_score").alias("greatest_score"),
        F.max("round").alias("last_scored_round"),
        F.max_by("cumulative_score", "round").alias("last_score"),
    )
    return aggregates.tournament_summary(aggregates.match_results(totals))


def score_audit(rounds: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one row per incorrect logged payoff and per incorrect or missing running total.

    Each total is validated against the previous round's total, so an error is reported where it
    occurs rather than on every later row. The first total after a gap cannot be validated.
    """
    moves = map_spans(rounds, _with_previous_totals, ["payoff", "cumulative"])
    findings = """inline(array(
        named_struct('problem', 'payoff', 'found', payoff != due_payoff,
                     'logged', payoff, 'expected', due_payoff),
        named_struct('problem', 'total', 'found', cumulative_score != due_total,
                     'logged', cumulative_score, 'expected', due_total),
        named_struct('problem', 'no_total', 'found', cumulative_score IS NULL,
                     'logged', bigint(NULL), 'expected', bigint(NULL))))"""
    return (
        with_payoffs(moves, manifests, log=rounds)
        .withColumn("due_payoff", payoff("action", "opponent_action"))
        .withColumn("due_total", F.col("total_before") + F.col("payoff"))
        .where(
            "payoff != due_payoff OR cumulative_score != due_total OR cumulative_score IS NULL"
        )
        .selectExpr(*SIDE_KEYS, "round", findings)
        .where("found")
        .drop("found")
    )


def _with_previous_totals(spans: DataFrame, sides: Sequences) -> DataFrame:
    """Explode spans into moves with their logged scores and the previous round's running total."""
    span_end = F.struct(
        F.expr("first_round + (n_rounds - 1) AS round"),
        F.expr("cumulative_by_round[n_rounds - 1] AS total"),
    )
    spans_with_prev = sides.scan(
        spans.withColumn("ending", span_end), Scan(lags={"prev": ("ending", 1)})
    )
    return explode_spans(spans_with_prev).selectExpr(
        *MOVE_COLUMNS,
        "payoff_by_round[offset] AS payoff",
        "cumulative_by_round[offset] AS cumulative_score",
        """CASE WHEN round = 1 THEN 0L
                WHEN offset > 0 THEN get(cumulative_by_round, offset - 1)
                WHEN round = prev.round + 1L THEN prev.total END AS total_before""",
    )


def rescore(
    totals: DataFrame,
    scenarios: Mapping[str, Payoffs] = SCENARIOS,
    baseline: str = "baseline",
) -> DataFrame:
    """Rescore the same moves under each payoff scenario and rank the players within each run."""
    outcome_counts = totals.groupBy("run_id", "player").agg(
        F.expr("sum(n_mutual_cooperation) AS n_reward"),
        F.expr("sum(n_rounds - n_cooperated - n_mutual_defection) AS n_temptation"),
        F.expr("sum(n_cooperated - n_mutual_cooperation) AS n_sucker"),
        F.expr("sum(n_mutual_defection) AS n_punishment"),
    )
    scenario_structs = [
        F.struct(
            F.lit(name).alias("scenario"),
            *(
                F.lit(points).alias(column)
                for column, points in payoffs._asdict().items()
            ),
        )
        for name, payoffs in scenarios.items()
    ]
    total_score = F.expr("""n_reward * payoff_reward + n_temptation * payoff_temptation
        + n_sucker * payoff_sucker + n_punishment * payoff_punishment AS total_score""")
    baseline_rank = F.max(F.when(F.col("scenario") == baseline, F.col("rank")))
    rank_gain = baseline_rank.over(Window.partitionBy("run_id", "player")) - F.col(
        "rank"
    )
    return (
        outcome_counts.repartition("run_id")
        .select("*", F.inline(F.array(*scenario_structs)))
        .select("run_id", "scenario", "player", total_score)
        .withColumn("rank", rank_by("total_score", "run_id", "scenario"))
        .withColumn("places_gained", rank_gain)
    )
