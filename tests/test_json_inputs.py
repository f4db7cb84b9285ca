"""Tests for strict JSON parsing of requests, decision lines and replies. All inputs are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dyadlake.functions.strict_json import with_json_object
from dyadlake.operators.calls import parse_decision_lines
from dyadlake.operators.schedule import validate_requests
from dyadlake.plans import model_players
from dyadlake.plans.catalog import get_job_sql
from dyadlake.sources.inputs import read_table
from tests.odd_logs import REPLIES
from tests.support import (
    START,
    assert_same_rows,
    column,
    duckdb_rows,
    make_input_df,
    records,
    session_settings,
    parse_strict_json_object,
)

JSON_FRAGMENTS = [
    *"{}[],:\"\\' \n\t\x00\x0c\ufeff0-.eE+/#é",
    *"NaN 01 true nul // \\u12".split(),
    '"k":',
]


@st.composite
def damaged_json(draw):
    text = draw(
        st.sampled_from([reply for reply in REPLIES if reply and len(reply) < 99])
    )
    for _ in range(draw(st.integers(0, 2))):
        offset = draw(st.integers(0, len(text)))
        fragment = draw(st.sampled_from(["", *JSON_FRAGMENTS]))
        n_replaced = draw(st.integers(0, 1))
        text = text[:offset] + fragment + text[offset + n_replaced :]
    return text


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_json(), min_size=150, max_size=150))
def test_json_object_validation_matches_stdlib(spark, texts):
    df = spark.createDataFrame(pa.table({"text": texts}))
    parsed_df = with_json_object(
        df, "text", {"action": "variant", "reason": "string"}, "parsed"
    )
    accepted = column(parsed_df.where("parsed IS NOT NULL").select("text"), "text")
    assert set(accepted) == {
        text for text in texts if parse_strict_json_object(text) is not None
    }


REQUEST_CASES = {
    "{}": "accepted",
    ' {"seed": null, "note": [1], "Seed": "x"}\n': "accepted",
    '{"seed": -9223372036854775808, "payoff_reward": -1, "strategies": []}': "accepted",
    '{"seed": "x", "seed": 1}': "accepted",
    None: "bad_json",
    "": "bad_json",
    "{'seed': 7}": "bad_json",
    '{"seed": 7} # again': "bad_json",
    '[{"seed": 7}]': "bad_json",
    '{"seed": "7", "strategies": ["nobody"]': "bad_json",
    '{"seed": "7", "strategies": ["nobody"]}': "bad_type",
    '{"seed": 9223372036854775808}': "bad_type",
    '{"seed": true}': "bad_type",
    '{"seed": {"a": 1, "a": 2}}': "bad_type",
    '{"n_rounds": 12.0}': "bad_type",
    '{"n_rounds": 1e2}': "bad_type",
    '{"include_self_play": 1}': "bad_type",
    '{"ollama_model": 3}': "bad_type",
    '{"strategies": "joss"}': "bad_type",
    '{"strategies": "[]"}': "bad_type",
    '{"strategies": ["joss", null]}': "bad_type",
    '{"strategies": [["joss"]]}': "bad_type",
    '{"strategies": ["joss", "Joss"]}': "unknown_strategy",
}


def run_request_review(spark, tables, configs, submitted_at=START):
    metadata = {"submitted_at": submitted_at, "run_suffix": "00ff00ff"}
    rows = [
        {"request_id": n, "config_json": text, **metadata}
        for n, text in enumerate(configs)
    ]
    requests_df = make_input_df(spark, "run_requests", rows * 2)
    registry_df = make_input_df(spark, "strategy_registry", tables["strategy_registry"])
    return records(validate_requests(requests_df, registry_df), "request_id")


def test_requests_get_first_applicable_status(spark, odd):
    rows = run_request_review(spark, odd, REQUEST_CASES)
    assert [(row["config_json"], row["status"]) for row in rows] == list(
        REQUEST_CASES.items()
    )
    assert all((row["seed"] is None) == (row["status"] != "accepted") for row in rows)


def test_accepted_request_overrides_only_specified_defaults(spark, odd):
    strategies = ["Zed", "Zed", "joss", "pavlov"]
    custom_config = json.dumps(
        {"strategies": strategies, "include_self_play": False, "seed": 7}
    )
    default_row, custom_row = run_request_review(spark, odd, ["{}", custom_config])
    fields = ("seed", "n_rounds", "ollama_model", "payoff_temptation", "n_matches")
    assert default_row["strategies"] == ["joss", "pavlov", "tit_for_tat"]
    assert [default_row[name] for name in fields] == [42, 2000, "llama3.2:3b", 5, 6]
    assert [custom_row[name] for name in fields] == [7, 2000, "llama3.2:3b", 5, 6]


def test_run_id_uses_utc_regardless_of_session_time_zone(spark, odd):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 5, 999999, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        (row,) = run_request_review(spark, odd, ["{}"], dst_gap_timestamp)
    assert row["run_id"] == "20250309T023005-00ff00ff"


def make_log_line(**overrides):
    return json.dumps({"slot": "a", "round": 1, "action": "C", **overrides})


LOG_LINE_CASES = {
    make_log_line(latency_ms=12, prompt=" é\n", extra={}, Round="x"): "ok",
    make_log_line(latency_ms=1e-7, round=-(2**31), fallback=None): "ok",
    make_log_line(latency_ms=10**40): "ok",
    "": "blank",
    " \t\r\n": "blank",
    "\N{NO-BREAK SPACE}": "bad_json",
    make_log_line()[:-1]: "bad_json",
    make_log_line() + make_log_line(): "bad_json",
    make_log_line(latency_ms=float("nan")): "bad_json",
    make_log_line(round=2**31): "bad_type",
    make_log_line(round="1", slot="x"): "bad_type",
    make_log_line(fallback="true"): "bad_type",
    make_log_line(latency_ms="1.5"): "bad_type",
    make_log_line(reasoning=5): "bad_type",
    make_log_line(action="c"): "bad_value",
    make_log_line(slot=None): "bad_value",
    make_log_line(round=None): "bad_value",
}


def test_decision_lines_get_first_applicable_status(spark):
    lines = [
        {"line_seq": n, "run_id": "r", "match_id": 0, "line": t}
        for n, t in enumerate(LOG_LINE_CASES)
    ]
    rows = records(
        parse_decision_lines(make_input_df(spark, "decision_lines", lines * 2)),
        "line_seq",
    )
    assert [(row["line"], row["status"]) for row in rows] == list(
        LOG_LINE_CASES.items()
    )
    assert [row["latency_ms"] for row in rows[:3]] == [12, 1e-7, 1e40]
    assert rows[0]["prompt"] == " é\n"
    assert {row["slot"] for row in rows[3:]} == {None}


def test_parsed_sample_lines_match_stdlib(spark, medium_dir):
    rows = records(
        parse_decision_lines(read_table(spark, medium_dir, "decision_lines"))
    )
    assert {row["status"] for row in rows} == {
        "ok",
        "blank",
        "bad_json",
        "bad_type",
        "bad_value",
    }
    for row in rows:
        expected = parse_strict_json_object(row["line"])
        assert (expected is None) == (row["status"] in ("blank", "bad_json"))
        if row["status"] == "ok":
            for field in row.keys() - {
                "line_seq",
                "run_id",
                "match_id",
                "line",
                "status",
            }:
                assert row[field] == expected.get(field)


def expected_decisions_and_moves(data_dir):
    """Return the expected decision per distinct reply, and cleaned moves by match and round."""
    moves_by_match = {}
    for move in duckdb_rows(data_dir, get_job_sql("clean_moves")):
        moves_by_match.setdefault((move["run_id"], move["match_id"]), {})[
            move["round"]
        ] = move

    decisions = []
    for row in duckdb_rows(
        data_dir, "SELECT DISTINCT * EXCLUDE (replied_at) FROM model_replies"
    ):
        raw = row.pop("response_raw")
        reply = parse_strict_json_object(raw)
        if reply is not None and reply.get("action") in ("C", "D"):
            reason = "" if reply.get("reason") is None else reply["reason"]
            if not isinstance(reason, str):
                reason = json.dumps(reason, separators=(",", ":"), ensure_ascii=False)
            row |= {"error": None, "action": reply["action"], "reasoning": reason[:500]}
        else:
            error = (
                "no_reply"
                if raw is None
                else "bad_json" if reply is None else "bad_action"
            )
            moves = moves_by_match.get((row["run_id"], row["match_id"]), {})
            prev_round = max((n for n in moves if n < row["round"]), default=None)
            opponent_action_col = "action_b" if row["slot"] == "a" else "action_a"
            action = (
                "C" if prev_round is None else moves[prev_round][opponent_action_col]
            )
            fallback_reason = f"[fallback:tit_for_tat] {error}"
            row |= {"error": error, "action": action, "reasoning": fallback_reason}
        decisions.append(row | {"fallback": row["error"] is not None})
    return decisions, moves_by_match


def test_parsed_replies_match_reference_implementation(spark, any_dir):
    decisions, _ = expected_decisions_and_moves(any_dir)
    assert_same_rows(
        records(model_players.parse_model_replies(spark, any_dir)), decisions
    )


def test_agreement_counts_first_valid_reply_per_model(spark, any_dir):
    decisions, moves_by_match = expected_decisions_and_moves(any_dir)
    metrics = {"CC": "n_both_c", "DD": "n_both_d", "CD": "n_softer", "DC": "n_harsher"}
    comparisons = {}
    for row in sorted(decisions, key=lambda row: row["reply_seq"]):
        move = moves_by_match.get((row["run_id"], row["match_id"]), {}).get(
            row["round"]
        )
        slot = row["slot"]
        if move and slot in ("a", "b") and not row["fallback"]:
            metric = metrics[row["action"] + move[f"action_{slot}"]]
            dedup_key = (row["model"], move["move_seq"], slot)
            comparisons.setdefault(
                dedup_key, (row["model"], move[f"player_{slot}"], metric)
            )

    actual = Counter()
    for row in records(model_players.replay_agreement(spark, any_dir)):
        actual.update(
            {
                (row["model"], row["player"], metric): row[metric]
                for metric in metrics.values()
            }
        )
        assert row["n_compared"] == sum(row[metric] for metric in metrics.values())
        assert (
            row["agreement_rate"]
            == (row["n_both_c"] + row["n_both_d"]) / row["n_compared"]
        )
    assert actual == Counter(comparisons.values())
