"""Tests for gold tables and scoring, using small tournaments with hand-computed results."""

from itertools import combinations, combinations_with_replacement

import pytest

from dyadlake.functions.game import Payoffs
from dyadlake.operators import aggregates
from dyadlake.operators.quality import run_checks
from dyadlake.operators.scoring import score_audit, score_moves
from dyadlake.operators.totals import raw_totals
from dyadlake.sources.scratch import materialize
from tests.support import (
    column,
    make_input_df,
    make_manifest,
    match,
    records,
    rewrite_row,
)

ROSTER = ["tit_for_tat", "always_defect", "pavlov", "grim_trigger"]


def actions(player, opponent):
    if player == "always_defect":
        return "D" * 120
    if opponent != "always_defect":
        return "C" * 120
    return "CD" * 60 if player == "pavlov" else "C" + "D" * 119


def totals(spark, rows):
    return raw_totals(make_input_df(spark, "match_rounds", rows))


def by_player(df, *columns):
    return {row["player"]: tuple(row[name] for name in columns) for row in records(df)}


@pytest.fixture(scope="module")
def gold(spark):
    rows = []
    for match_id, (a, b) in enumerate(combinations_with_replacement(ROSTER, 2)):
        rows += match(actions(a, b), actions(b, a), a, b, match_id=match_id)
    manifests = make_input_df(spark, "run_manifests", [make_manifest()])
    return aggregates.build_gold_tables(materialize(totals(spark, rows)), manifests)


def test_leaderboard_ranks_ties_equally_and_counts_self_play_twice(gold):
    columns = (
        "rank",
        "total_score",
        "n_matches",
        "wins",
        "losses",
        "draws",
        "win_loss_ratio",
    )
    assert by_player(gold["tournament_summary"], *columns) == {
        "tit_for_tat": (1, 1559, 5, 0, 1, 4, 0),
        "grim_trigger": (1, 1559, 5, 0, 1, 4, 0),
        "pavlov": (3, 1500, 5, 0, 1, 4, 0),
        "always_defect": (4, 848, 5, 3, 0, 2, None),
    }


def test_always_defect_wins_short_tournament_without_self_play(spark):
    rows = []
    for match_id, (a, b) in enumerate(combinations(ROSTER[:3], 2)):
        rows += match(actions(a, b)[:8], actions(b, a)[:8], a, b, match_id=match_id)
    summary = aggregates.leaderboard(make_input_df(spark, "match_rounds", rows))
    assert by_player(
        summary, "rank", "total_score", "avg_score_per_round", "coop_rate"
    ) == {
        "always_defect": (1, 36, 2.25, 0),
        "tit_for_tat": (2, 31, 1.9375, 0.5625),
        "pavlov": (3, 28, 1.75, 0.75),
    }


def test_only_pavlov_has_forgiveness_events(gold):
    assert by_player(
        gold["forgiveness_index"], "forgiveness_events", "retaliation_events"
    ) == {
        "tit_for_tat": (0, 119),
        "grim_trigger": (0, 119),
        "pavlov": (59, 60),
        "always_defect": (0, 533),
    }


def test_matchup_scores_agree_for_reversed_pairs(gold):
    cells = {
        (row["player"], row["opponent"]): row for row in records(gold["matchup_matrix"])
    }
    assert len(cells) == 16
    for (player, opponent), cell in cells.items():
        assert cell["player_score"] == cells[opponent, player]["opponent_score"]


def test_drift_has_one_row_per_hundred_rounds(gold):
    pavlov_rows = records(
        gold["behavioral_drift"].where("player = 'pavlov'"), "round_bucket"
    )
    buckets = [(row["round_bucket"], row["n_observations"]) for row in pavlov_rows]
    assert buckets == [(1, 500), (101, 100)]


def test_valid_tournament_passes_all_quality_checks(gold):
    assert column(run_checks(gold), "passed") == [True] * 24


@pytest.mark.parametrize(("final", "score"), [("greatest", -2), ("last", -6)])
def test_final_score_modes_differ_with_negative_payoffs(spark, final, score):
    rows = match("CCC", "DDD", payoffs=Payoffs(3, 5, -2, 1))
    results = aggregates.match_results(totals(spark, rows), final)
    assert column(results, "final_score", "player_slot") == [score, 15]


def test_self_play_can_have_a_winner(spark):
    results = aggregates.match_results(totals(spark, match("DD", "CC", "x", "x")))
    summary = aggregates.tournament_summary(results)
    assert by_player(summary, "n_matches", "wins", "losses") == {"x": (2, 1, 1)}


def test_leaderboard_averages_over_matches_and_drift_over_rounds(spark):
    totals_df = totals(spark, match("C", "C") + match("DDD", "CCC", match_id=1))
    summary = aggregates.tournament_summary(aggregates.match_results(totals_df))
    assert by_player(summary, "coop_rate")["x"] == (0.5,)
    assert by_player(aggregates.behavioral_drift(totals_df), "coop_rate")["x"] == (
        0.25,
    )


def test_score_moves_scores_each_outcome_and_leaves_invalid_rounds_null(spark):
    moves = make_input_df(spark, "move_log", match("CCXDD", "CDCCD"))
    scored = records(
        score_moves(moves, make_input_df(spark, "run_manifests", [make_manifest()])),
        "round",
    )
    payoffs = [(row["payoff_a"], row["payoff_b"]) for row in scored]
    assert payoffs == [(3, 3), (0, 5), (None, None), (5, 0), (1, 1)]
    assert [row["cumulative_a"] for row in scored] == [3, 3, 3, 8, 9]


def test_scored_moves_pass_score_audit(spark):
    rows = match("CCDDC", "CDCDD")
    moves = make_input_df(
        spark, "move_log", [*rows, rewrite_row(rows[0], action_a="D")]
    )
    manifests = make_input_df(spark, "run_manifests", [make_manifest(payoff_sucker=-2)])
    assert records(score_audit(score_moves(moves, manifests), manifests)) == []
