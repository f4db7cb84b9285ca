"""Tests for backtesting user-defined strategies from SQL, checked against plain Python."""

import re

import pytest

from dyadlake.operators.backtests import CANDIDATE_RULES
from dyadlake.plans.audits import BACKTEST_SUMMARY_SQL, backtest_rules
from dyadlake.schemas import SIDE_KEYS
from dyadlake.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS
from tests.lakes import runs
from tests.support import (
    assert_same_rows,
    clean_sides,
    column,
    match,
    explain_plan,
    records,
    session_settings,
    write_tables,
)


def soft_majority(theirs):
    return [
        "CD"[theirs[:n].count("D") > theirs[:n].count("C")] for n in range(len(theirs))
    ]


def gradual(theirs):
    moves = "C"
    while len(moves) < len(theirs):
        history = theirs[: len(moves)]
        moves += "D" * history.count("D") + "CC" if history.endswith("D") else "C"
    return moves[: len(theirs)]


def test_candidate_rules_match_reference_implementations(spark, any_dir):
    expected = []
    for side, rows in clean_sides(any_dir).items():
        for rule in (soft_majority, gradual):
            proposals = rule("".join(row["opponent_action"] for row in rows))
            differing_rounds = [
                row["round"]
                for row, proposal in zip(rows, proposals)
                if proposal != row["action"]
            ]
            metrics = {"n_moves": len(rows), "n_cooperate": proposals.count("C")}
            first_differing = min(differing_rounds, default=None)
            metrics |= {
                "n_differing": len(differing_rounds),
                "first_differing_round": first_differing,
            }
            keys = {
                "rule": rule.__name__,
                **dict(zip(SIDE_KEYS, side)),
                "player": rows[0]["player"],
            }
            expected.append(keys | metrics)
    assert_same_rows(records(backtest_rules(spark, any_dir)), expected)


def test_custom_rule_runs_from_lake_sql_with_fresh_state_per_side(spark, lake):
    class ContraryRule:
        """Play C, invert the player's previous logged move in rounds 2 and 3, then play C."""

        def __init__(self):
            self.n_asked = 0

        def decide(self, own, theirs):
            self.n_asked += 1
            assert len(own) == len(theirs) == self.n_asked - 1
            return "D" if own[-1:] == ["C"] and self.n_asked <= 3 else "C"

    class InvalidActionRule:
        def decide(self, own, theirs):
            return "maybe"

    rules = {**CANDIDATE_RULES, "contrary": ContraryRule, "mumbling": InvalidActionRule}
    lake.silver.enrich_pending(runs(spark, "a", "b", moves="CDCC")[1])
    query = "SELECT * FROM propose(TABLE(SELECT * FROM silver_rounds WHERE run_id = 'b'), '{}')"
    proposals = column(
        lake.sql(query.format("contrary"), rules), "proposal", "player_slot", "round"
    )
    assert "".join(proposals) == "CDCC" + "CDDC"
    with pytest.raises(
        Exception, match="Valid names: contrary, gradual, mumbling, soft_majority"
    ):
        lake.sql(query.format("unknown"))
    with pytest.raises(Exception, match="mumbling proposed 'maybe'"):
        lake.sql(query.format("mumbling")).collect()


def test_spans_encode_same_proposals_as_moves_in_fewer_rows(spark, tmp_path):
    rounds = [row for row in match("CDDCC" * 12, "DCC" * 20) if row["round"] != 30]
    data_dir = write_tables(tmp_path, {"match_rounds": rounds})
    spans = records(
        backtest_rules(spark, data_dir, text="FROM propose_spans(TABLE({spans}))")
    )
    moves = records(
        backtest_rules(spark, data_dir, text="FROM propose(TABLE({moves}))")
    )
    assert (len(spans), len(moves)) == (2 * 4, 2 * 2 * 59)
    assert {
        (rule, span["player_slot"], span["first_round"] + offset): "CD"[
            mask >> offset & 1
        ]
        for span in spans
        for rule, mask in dict(span["proposed"]).items()
        for offset in range(span["n_rounds"])
    } == {
        (move["rule"], move["player_slot"], move["round"]): move["proposal"]
        for move in moves
    }


@pytest.mark.parametrize("task_rows", [100, 1_000_000])
def test_udtf_reuses_window_partitioning_and_aggregation_shuffles_once(
    spark, small_dir, task_rows
):
    with session_settings(spark, {MAX_TASK_ROWS: task_rows}):
        plan = explain_plan(backtest_rules(spark, small_dir))
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|Window|BatchEvalPythonUDTF)\b", plan, re.MULTILINE
    )
    assert operators[operators.index("Window") :] == [
        "Window",
        "BatchEvalPythonUDTF",
        "Exchange",
    ]


@pytest.mark.parametrize("limits", [{}, {MAX_GROUP_ROWS: 100}, {MAX_TASK_ROWS: 10}])
def test_side_grouping_handles_null_keys_duplicates_and_renamed_players(
    spark, tmp_path, limits
):
    long_match = match("C" * 120, "D" * 120, run_id="long")
    long_match[0] |= {"player_a": None, "player_b": "z"}
    keys = [(None, None), (None, 0), ("", 0), ("r", None)]
    short_matches = [
        row
        for run_id, match_id in keys
        for row in match("CCC", "DDD", run_id=run_id, match_id=match_id)
    ]
    write_tables(tmp_path, {"match_rounds": long_match[::-1] + short_matches})
    data_dir = write_tables(
        tmp_path, {"match_rounds": short_matches + long_match[50:60]}, part=1
    )
    with session_settings(spark, limits):
        actual = records(backtest_rules(spark, data_dir))
        shuffle_sql = BACKTEST_SUMMARY_SQL.replace(", in_order => true", "")
        assert_same_rows(
            actual, records(backtest_rules(spark, data_dir, text=shuffle_sql))
        )
    assert {
        tuple(row.values())[1:] for row in actual if row["rule"] == "soft_majority"
    } == {
        ("long", 0, "a", None, 120, 1, 119, 2),
        ("long", 0, "b", "z", 120, 120, 120, 1),
        *((*key, "a", "x", 3, 1, 2, 2) for key in keys),
        *((*key, "b", "y", 3, 3, 3, 1) for key in keys),
    }


def test_backtest_is_empty_without_valid_rounds(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"match_rounds": match("X", "C")})
    assert records(backtest_rules(spark, data_dir)) == []
