"""Tests that span-based pre-aggregation matches row-level processing on arbitrary round logs."""

import random

import pytest

from dyadlake.operators.cleaning import clean_rounds
from dyadlake.operators.enrichment import enrich_rounds
from dyadlake.operators.history import MAX_LOOKBACK, live_moves_with_past, with_past
from dyadlake.operators.spans import MOVE_COLUMNS, clean_actions, map_spans
from dyadlake.operators.totals import raw_totals, silver_totals
from dyadlake.settings import MAX_GROUP_ROWS
from dyadlake.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    clean_sides,
    column,
    make_input_df,
    match,
    records,
    rewrite_row,
    session_settings,
    write_tables,
)

INT_LIMIT, BIGINT_LIMIT = 2**31, 2**63


def make_consecutive_rounds(rng, match_id, first_round):
    """Generate consecutive synthetic rounds, a few with deliberately invalid or extreme values."""
    length = rng.randint(1, 60)
    rows = match(
        rng.choices("CD", k=length), rng.choices("CCD", k=length), match_id=match_id
    )
    anomalies = [
        {"payoff_a": None},
        {"action_b": "?"},
        {"player_a": "renamed"},
        {"cumulative_b": None},
        *(
            {"payoff_b": points}
            for points in (-INT_LIMIT, -17, -16, 15, 16, INT_LIMIT - 1)
        ),
        *(
            {"cumulative_a": total}
            for total in (-BIGINT_LIMIT, -257, 255, 256, BIGINT_LIMIT - 1)
        ),
    ]
    return [
        {**row, "round": first_round + offset, **rng.choice([{}] * 90 + anomalies)}
        for offset, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory):
    """Write matches as overlapping round ranges, so deduplication often keeps only part of a span."""
    rng, rows = random.Random(11), []
    for match_id, base_round in enumerate(
        [1, 1, -70, -INT_LIMIT + 100, INT_LIMIT - 200]
    ):
        for _ in range(8):
            rows += make_consecutive_rounds(
                rng, match_id, base_round + rng.randint(0, 140)
            )
    reversed_rows = match("CDD" * 20, "DCCD" * 15, match_id=9)[::-1]
    rows += [rewrite_row(row) for row in reversed_rows] + rng.sample(rows, 100)
    rng.shuffle(rows)
    return write_tables(tmp_path_factory.mktemp("tangled"), {"match_rounds": rows})


@pytest.fixture(params=[100_000, 20], ids=["whole", "split"])
def tangled(spark, tangled_dir, request):
    with session_settings(spark, {MAX_GROUP_ROWS: request.param}):
        yield read_table(spark, tangled_dir, "match_rounds")


def test_span_actions_match_clean_rounds(tangled):
    expected = records(clean_rounds(tangled).select(*MOVE_COLUMNS))
    assert_same_rows(records(clean_actions(tangled)), expected)


def test_raw_totals_match_silver_totals(tangled):
    assert_same_rows(
        records(raw_totals(tangled)), records(silver_totals(enrich_rounds(tangled)))
    )


@pytest.mark.parametrize("length", [MAX_LOOKBACK, 100])
def test_lookback_of_any_length_crosses_span_boundaries(tangled, tangled_dir, length):
    expected = []
    for rows in clean_sides(tangled_dir).values():
        opponent_moves = "".join(row["opponent_action"] for row in rows)
        expected += [
            {name: row[name] for name in MOVE_COLUMNS}
            | {"recent": opponent_moves[:n][-length:]}
            for n, row in enumerate(rows)
        ]
    features_df = with_past(
        tangled, lambda history: {"recent": history.their_recent(length)}
    )
    assert_same_rows(records(features_df), expected)


@pytest.mark.parametrize(
    ("table", "operator"),
    [("match_rounds", with_past), ("move_log", live_moves_with_past)],
)
def test_lagged_moves_and_counts_support_arbitrary_lookback(
    spark, tight_limits, table, operator
):
    rng = random.Random(5)
    own_moves, opponent_moves = ("".join(rng.choices("CD", k=150)) for _ in range(2))

    def build_features(history):
        return {
            "old": history.own(65),
            "n": history.their_defections(70),
            "last": history.their_recent(33),
        }

    features_df = operator(
        make_input_df(spark, table, match(own_moves, opponent_moves)), build_features
    ).where("player_slot = 'a'")
    assert [
        (row["old"], row["n"], row["last"]) for row in records(features_df, "round")
    ] == [
        (
            own_moves[n - 65] if n >= 65 else None,
            opponent_moves[:n][-70:].count("D"),
            opponent_moves[:n][-33:],
        )
        for n in range(150)
    ]


def test_ordered_match_packs_into_one_span_per_word_despite_duplicates(spark):
    rounds_df = make_input_df(spark, "match_rounds", match("CD" * 30, "DDC" * 20) * 3)
    spans_df = map_spans(
        rounds_df, lambda df, _: df.where("player_slot = 'a'"), ["payoff"]
    )
    assert column(spans_df, "n_rounds", "first_round") == [25, 25, 10]
