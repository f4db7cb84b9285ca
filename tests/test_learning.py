"""Check fitted models against exact equations where available, otherwise on held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from dyadlake.learning import families, intervals, move_models, ratings, reasons
from dyadlake.plans.catalog import get_job_sql, with_definitions
from dyadlake.settings import MAX_BROADCAST_ROWS
from tests.support import (
    make_call,
    column,
    duckdb_rows,
    make_input_df,
    match,
    records,
    session_settings,
)

SIDE_KEY = ["run_id", "match_id", "player_slot"]


def sql_to_pandas(data_dir, query):
    return pd.DataFrame(duckdb_rows(data_dir, with_definitions(query)))


def assert_ratings_fit_games(games, rating_rows):
    strength = {row["player"]: row["strength"] for row in rating_rows}
    n_games = Counter()
    actual_points = Counter()
    expected_points = Counter()
    for game in games:
        points = {"win": 1, "draw": 0.5, "loss": 0}[game["outcome"]]
        a, b = game["player"], game["opponent"]
        for player, opponent, earned in ((a, b, points), (b, a, 1 - points)):
            n_games[player] += 1
            actual_points[player] += earned
            expected_points[player] += strength[player] / (
                strength[player] + strength[opponent]
            )
    assert {row["player"]: (row["n_games"], row["points"]) for row in rating_rows} == {
        player: (n_games[player], actual_points[player]) for player in n_games
    }
    for player, s in strength.items():
        assert expected_points[player] + s / (s + 1) == pytest.approx(
            actual_points[player] + 0.5, rel=1e-9
        )


def make_games(*outcome_counts):
    return [
        {"player_slot": "a", "player": player, "opponent": opponent, "outcome": outcome}
        for player, opponent, outcome, count in outcome_counts
        for _ in range(count)
    ]


def test_ratings_stay_finite_for_one_sided_results_and_disconnected_players(spark):
    win_chain = [(f"p{n}", f"p{n + 1}", "win", 500) for n in range(12)]
    games = make_games(*win_chain, ("island", "isle", "draw", 1))
    ratings_df = ratings.strategy_ratings(spark.createDataFrame(pd.DataFrame(games)))
    assert_ratings_fit_games(games, records(ratings_df))


def test_ratings_converge_when_players_exceed_broadcast_limit(spark):
    games = make_games(
        ("x", "y", "win", 1), ("x", "z", "win", 1), ("y", "z", "draw", 1)
    )
    with session_settings(spark, {MAX_BROADCAST_ROWS: 2}):
        ratings_df = ratings.strategy_ratings(
            spark.createDataFrame(pd.DataFrame(games))
        )
    assert_ratings_fit_games(games, records(ratings_df))


def test_multi_chunk_confidence_intervals_do_not_depend_on_partitioning(spark):
    results_df = spark.range(9000).selectExpr(
        "'x' AS player", "id AS final_score", "7 AS n_rounds"
    )
    (ci_2_partitions,), (ci_7_partitions,) = (
        records(intervals.score_confidence_intervals(results_df.repartition(n)))
        for n in (2, 7)
    )
    assert (ci_2_partitions["low"], ci_2_partitions["high"]) == (
        ci_7_partitions["low"],
        ci_7_partitions["high"],
    )
    std_error = np.std(np.arange(9000) / 7) / math.sqrt(9000)
    assert ci_2_partitions["high"] - ci_2_partitions["low"] == pytest.approx(
        2 * 1.96 * std_error, rel=0.1
    )


def test_next_move_model_does_not_leak_current_or_future_held_out_moves(
    spark, tight_limits
):
    def predict_first_three_rounds(suffix):
        rows = match("CDCDCD", "DDDCCC")
        rows += match("CD" + suffix, "DD" + suffix, "x", "new", match_id=4)
        predictions_df = move_models.next_move_model(
            make_input_df(spark, "match_rounds", rows)
        )
        return column(
            predictions_df.where("round <= 3"), "p_cooperate", "player_slot", "round"
        )

    probabilities = predict_first_three_rounds("CCCC")
    assert probabilities == predict_first_three_rounds("DDDD")
    assert len(probabilities) == 6
    assert None not in probabilities


def test_label_seen_only_in_held_out_matches_is_never_predicted(spark, odd):
    rows = match("CC", "DD", "tit_for_tat", "Zed") + match(
        "D", "D", "joss", "Zed", match_id=9
    )
    registry_df = make_input_df(spark, "strategy_registry", odd["strategy_registry"])
    predictions_df = move_models.identify_strategy(
        make_input_df(spark, "match_rounds", rows), registry_df
    )
    assert column(predictions_df, "predicted") == ["tit_for_tat"]


@pytest.mark.parametrize("n_points", [1, 3, 6])
def test_few_distinct_profiles_get_one_cluster_each(spark, n_points):
    response_exprs = (
        f"(id % {n_points}) / 10 AS {name}" for name in families.RESPONSE_COLUMNS
    )
    profiles_df = spark.range(30).selectExpr(
        "'r' AS run_id", "string(id) AS player", *response_exprs
    )
    clusters_pdf = families.behaviour_clusters(profiles_df).toPandas()
    assert clusters_pdf.cluster.nunique() == n_points
    assert clusters_pdf.distance.max() < 1e-12


def make_calls_df(spark, *samples):
    """Build a DataFrame of synthetic LLM calls from (match_id, persona, reasoning) tuples."""
    calls = [
        make_call(n, match_id=match_id, persona=persona, reasoning=text)
        for n, (match_id, persona, text) in enumerate(samples)
    ]
    return make_input_df(spark, "llm_decisions", calls)


def test_persona_prediction_ignores_case_and_handles_unknown_tokens(spark):
    training = [
        (0, "kind", "Доверие heals"),
        (0, "kind", "we heal"),
        (1, "sly", "grab it"),
    ]
    held_out = [
        (4, "new", text) for text in ("grab it", "  GRAB it ", "доверие", "123 ?")
    ]
    rows = records(
        reasons.predict_persona_from_reason(make_calls_df(spark, *training, *held_out)),
        "call_seq",
    )
    assert [row["predicted"] for row in rows] == ["sly", "sly", "kind", "kind"]
    assert rows[0]["confidence"] == rows[1]["confidence"]


def test_single_training_persona_is_always_predicted(spark):
    predictions_df = reasons.predict_persona_from_reason(
        make_calls_df(spark, (0, "kind", "a"), (4, "sly", "b"))
    )
    assert column(predictions_df, "predicted") == ["kind"]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(3)
    topic_terms = {
        "kind": ["friend", "heal", "share", "trust", "warm"],
        "sly": ["grab", "loot", "prey", "profit", "trick"],
    }
    samples = [
        (0, persona, " ".join(rng.sample(topic_terms[persona], 4)))
        for persona in [*topic_terms] * 30
    ]
    calls_df = make_calls_df(spark, *samples, *[(0, "sly", "123")] * 10)
    topic_rows = records(reasons.reason_topics(calls_df, n_topics=2, n_top_terms=5))
    actual = {
        (r["persona"], r["share"]): sorted((r["top_terms"] or "").split())
        for r in topic_rows
    }
    assert actual == {
        ("kind", 1): topic_terms["kind"],
        ("sly", 0.75): topic_terms["sly"],
        ("sly", 0.25): [],
    }
