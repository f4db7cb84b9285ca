"""Tests for cleaning and enrichment, using small matches with hand-computed results."""

import pytest

from dyadlake.operators.cleaning import clean_moves, clean_rounds
from dyadlake.operators.enrichment import Sizes, enrich_rounds
from dyadlake.operators.history import history_features, with_past
from tests.support import column, make_input_df, match, records, rewrite_row


def side_columns(df, slot="a"):
    rows = records(df.where(f"player_slot = '{slot}'"), "round")
    return {name: [row[name] for row in rows] for name in df.columns}


def run_enrichment(spark, rows, **window_sizes):
    return enrich_rounds(
        make_input_df(spark, "match_rounds", rows), Sizes(**window_sizes)
    )


def test_computes_lag_and_cumulative_features_per_slot(spark):
    side_a = side_columns(run_enrichment(spark, match("CDDDDDDD", "DDDDDDDD")))
    assert side_a["payoff"] == [0] + [1] * 7
    assert side_a["prev_action"] == [None, "C"] + ["D"] * 6
    assert side_a["coop_rate_so_far"] == [1 / n for n in range(1, 9)]
    assert side_a["defections_so_far"] == list(range(8))
    assert side_a["retaliated"] == [False] + [True] * 7
    assert not any(side_a["forgave"])
    assert all(side_a["betrayed"])


def test_flags_cooperation_after_opponent_defection_as_forgiveness(spark):
    side_b = side_columns(run_enrichment(spark, match("DDDDDDDD", "CDCDCDCD")), "b")
    assert [n for n, forgave in zip(side_b["round"], side_b["forgave"]) if forgave] == [
        3,
        5,
        7,
    ]


@pytest.mark.parametrize(
    ("window", "rates"), [(1, [1, 0, 0, 1, 1]), (3, [1, 1 / 2, 1 / 3, 1 / 3, 2 / 3])]
)
def test_rolling_rate_starts_with_partial_windows(spark, window, rates):
    side_a = side_columns(
        run_enrichment(spark, match("CDDCC", "CCCCC"), rolling_window=window)
    )
    assert side_a["rolling_coop_rate"] == rates


def test_round_bucket_floors_non_positive_rounds(spark):
    rows = [{**row, "round": row["round"] - 4} for row in match("C" * 8, "C" * 8)]
    side_a = side_columns(run_enrichment(spark, rows, bucket_size=3))
    assert side_a["round_bucket"] == [-5, -2, -2, -2, 1, 1, 1, 4]


@pytest.mark.parametrize("size", ["rolling_window", "bucket_size"])
def test_window_sizes_must_be_positive(spark, size):
    with pytest.raises(ValueError, match=size):
        run_enrichment(spark, [], **{size: 0})


def test_prev_action_skips_missing_rounds(spark):
    first, second, _, fourth = match("CDCC", "CCCC")
    assert side_columns(run_enrichment(spark, [fourth, first, second]))[
        "prev_action"
    ] == [None, "C", "D"]


def test_windows_are_partitioned_by_run(spark):
    rows = match("DD", "DD", run_id="one") + match("CC", "CC", run_id="two")
    second_run = side_columns(run_enrichment(spark, rows).where("run_id = 'two'"))
    assert (second_run["prev_action"], second_run["defections_so_far"]) == (
        [None, "C"],
        [0, 0],
    )


def test_clean_rounds_keeps_first_valid_row_per_slot(spark):
    (row,) = match("C", "C")
    rows = [
        {**row, "action_a": "X"},
        rewrite_row(row, payoff_a=None),
        rewrite_row(row, action_a="D"),
    ]
    cleaned = records(
        clean_rounds(make_input_df(spark, "match_rounds", rows[::-1] * 2)),
        "player_slot",
    )
    assert [row["action"] + row["opponent_action"] for row in cleaned] == ["DC", "CC"]


def test_clean_moves_keeps_first_valid_row(spark):
    (row,) = match("C", "C")
    rows = [{**row, "action_b": "c"}, rewrite_row(row, action_a="D"), rewrite_row(row)]
    assert column(
        clean_moves(make_input_df(spark, "move_log", rows[::-1])), "action_a"
    ) == ["D"]


def test_history_features_exclude_current_move(spark):
    rounds_df = make_input_df(
        spark, "match_rounds", match("C" * 30 + "D", "C" * 25 + "D" * 5 + "C")
    )
    side_a = side_columns(history_features(rounds_df))
    features = [
        "n_prior",
        "opponent_recent",
        "own_coop_rate",
        "opponent_coop_rate",
        "prev_action",
    ]
    assert [side_a[name][0] for name in features] == [0, "", None, None, None]
    assert [side_a[name][-1] for name in features] == [
        30,
        "CCCCCDDDDD",
        1.0,
        25 / 30,
        "C",
    ]


def test_defection_count_is_limited_to_lookback_window(spark):
    rounds_df = make_input_df(spark, "match_rounds", match("CCCCCC", "DDCDCC"))
    counts_df = with_past(
        rounds_df, lambda history: {"n": history.their_defections(last=2)}
    )
    assert side_columns(counts_df)["n"] == [0, 1, 2, 1, 1, 1]


def test_history_lookup_rejects_zero_lag(spark):
    with pytest.raises(ValueError, match="back"):
        with_past(
            make_input_df(spark, "match_rounds", []),
            lambda history: {"peek": history.theirs(0)},
        )
