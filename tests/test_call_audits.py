"""Tests for prompt audits and repeatability, using synthetic calls and hand-computed results."""

from dyadlake.operators.call_audits import (
    LOGGED_OPENING_PROMPT,
    model_repeatability,
    prompt_history_audit,
)
from tests.support import make_call, make_input_df, make_manifest, match, records


def prompt(turn, recent_moves, opponent_coop_pct, own_coop_pct, last_moves):
    return (
        f"Turn {turn}.\nSeen lately: {recent_moves}\nShare of C: them {opponent_coop_pct}%, you {own_coop_pct}%.\n"
        f"Turn before: you {last_moves[0]}, them {last_moves[1]}.\nAnswer as JSON."
    )


def test_audit_classifies_prompts_as_ok_stale_wrong_or_unverifiable(spark):
    rounds = match("CCCDDDDDXC", "CDDDDDDDCC")
    rounds.append({**rounds[3], "round": 0})
    second_prompt = prompt(2, "C", 100, 100, "CC")
    ninth_prompt = prompt(9, "CDDDDDDD", 12, 38, "DD")
    cases = [
        (1, "a", LOGGED_OPENING_PROMPT, "ok", LOGGED_OPENING_PROMPT),
        (1, "x", "Hello.", "wrong", LOGGED_OPENING_PROMPT),
        (2, "a", LOGGED_OPENING_PROMPT, "stale", second_prompt),
        (2, "A", second_prompt, "unverifiable", None),
        (9, "a", ninth_prompt, "ok", ninth_prompt),
        (9, "a", prompt(9, "CDDDDDD", 14, 43, "DD"), "stale", ninth_prompt),
        (9, "b", ninth_prompt, "wrong", prompt(9, "CCCDDDDD", 38, 12, "DD")),
        (11, "a", ninth_prompt, "unverifiable", None),
        (-(2**31), "a", LOGGED_OPENING_PROMPT, "unverifiable", None),
    ]
    calls = [
        make_call(n, round=case[0], slot=case[1], prompt=case[2])
        for n, case in enumerate(cases)
    ]
    tables = make_input_df(spark, "llm_decisions", calls * 2), make_input_df(
        spark, "match_rounds", rounds
    )
    audit = records(prompt_history_audit(*tables), "call_seq")
    assert [(row["status"], row["expected_prompt"]) for row in audit] == [
        case[3:] for case in cases
    ]


def test_repeatability_counts_identical_request_pairs_within_and_across_runs(spark):
    seeds = {"r": 1, "rerun": 1, "other": 2, "unseeded": None}
    manifests = [make_manifest(run_id, seed=seed) for run_id, seed in seeds.items()]
    call_overrides = [
        {},
        {"run_id": "rerun", "response_raw": None},
        {"action": "D", "response_raw": None},
        {"run_id": "rerun"},
        {"run_id": "other"},
        {"prompt": "Your move. "},
        {"run_id": "unseeded"},
        {"fallback": True},
        {"action": "c"},
        {"persona": "llm_lone"},
    ]
    calls = make_input_df(
        spark,
        "llm_decisions",
        [make_call(n, **fields) for n, fields in enumerate(call_overrides)] * 2,
    )
    actual = sorted(
        model_repeatability(
            calls, make_input_df(spark, "run_manifests", manifests)
        ).collect()
    )
    assert [row[2:] for row in actual] == [
        (6, 3, 1, 6, 3, 2, 0.5),
        (1, 1, 0, 0, 0, 0, None),
    ]
