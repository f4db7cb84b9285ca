"""Tests for the parameters of the analyst-facing views."""

from datetime import timedelta

import pytest

from dyadlake.operators import aggregates, browsing
from dyadlake.operators.schedule import expected_pairings
from dyadlake.operators.totals import raw_totals
from dyadlake.sources.scratch import materialize
from tests.support import START, column, make_input_df, make_manifest, match, records

FIRST = "1-aaaaaaaa"
TWIN = "2-aaaaaaaa"
GREEDY = "3-b.`bbbbb"


@pytest.fixture(scope="module")
def gold(spark):
    manifests = [
        make_manifest(FIRST),
        make_manifest(TWIN),
        make_manifest(
            GREEDY, payoff_temptation=10, created_at=START - timedelta(days=1)
        ),
    ]
    rounds = match("D", "C", run_id=FIRST) + match("C", "D", run_id=TWIN)
    rounds += match("C", "C", "x", "z", run_id=GREEDY)
    totals = materialize(raw_totals(make_input_df(spark, "match_rounds", rounds)))
    tables = aggregates.build_gold_tables(
        totals, make_input_df(spark, "run_manifests", manifests)
    )
    return {name: materialize(df) for name, df in tables.items()}


def test_rank_pivot_has_one_column_per_run_despite_duplicate_labels(gold):
    pivot = browsing.rank_pivot(
        gold["cross_run_summary"], [GREEDY, "absent", FIRST, TWIN]
    )
    assert pivot.columns == [
        "player",
        "seed=42 T=10 [b.`bbbbb]",
        f"seed=42 T=5 [aaaaaaaa] {FIRST}",
        f"seed=42 T=5 [aaaaaaaa] {TWIN}",
    ]
    assert sorted(pivot.collect()) == [
        ("x", 1, 1, 2),
        ("y", None, 2, 1),
        ("z", 1, None, None),
    ]


def test_slice_gold_accepts_run_ids_or_catalog_rows(gold):
    drift = gold["behavioral_drift"]
    high_temptation_runs = gold["run_catalog"].where("payoff_temptation = 10")
    assert column(browsing.slice_gold(drift, [TWIN], ["y", "Y"]), "avg_payoff") == [5]
    assert column(
        browsing.slice_gold(drift, high_temptation_runs), "player", "player"
    ) == ["x", "z"]
    assert browsing.slice_gold(drift, []).isEmpty()


def test_runs_matching_filters_table_by_run_setting(gold):
    matchups = gold["matchup_matrix"]
    catalog = gold["run_catalog"]
    filtered_df = browsing.runs_matching(matchups, catalog, "payoff_temptation > 5")
    assert column(filtered_df, "run_id") == [GREEDY] * 2


def test_latest_run_breaks_ties_by_id(gold):
    assert column(browsing.latest_run(gold["run_catalog"]), "run_id") == [TWIN]


def test_compare_runs_returns_selected_runs_and_metrics_chronologically(gold):
    series = browsing.compare_runs(
        gold["cross_run_summary"], gold["run_catalog"], [TWIN, GREEDY], ["total_score"]
    )
    points = [
        (row["step"], row["value"])
        for row in records(series.where("player = 'x'"), "step")
    ]
    assert points == [(1, 3), (2, 0)]


def test_matchup_pivot_has_columns_for_selected_opponents(gold):
    pivot = browsing.matchup_pivot(gold["matchup_matrix"], ["z"], ["player_score"])
    rows = records(pivot.where("player = 'x'"), "run_id")
    assert [(row["vs_z"], row["vs_others"]) for row in rows] == [
        (None, 5),
        (None, 0),
        (3, None),
    ]


def test_podium_includes_ties(gold):
    winners = browsing.podium(gold["cross_run_summary"], 1, f"run_id != '{FIRST}'")
    assert column(winners, "player", "position") == ["y", "x", "z"]


def test_four_players_yield_ten_pairings_or_six_without_self_play(spark):
    roster = ["a", "b", "c", "llm_d"]
    manifests = [
        make_manifest("apart", strategies=roster, include_self_play=False),
        make_manifest("mirrored", strategies=roster),
    ]
    schedule = expected_pairings(make_input_df(spark, "run_manifests", manifests))
    assert column(schedule, "match_id", "run_id", "match_id") == [*range(6), *range(10)]
    assert column(schedule, "planned_rounds", "run_id", "match_id")[:6] == [
        8,
        8,
        5,
        8,
        5,
        5,
    ]
