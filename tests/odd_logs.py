"""Synthetic input tables for tests, deliberately corrupted with every known data quality issue."""

import json
import random
from datetime import timedelta
from itertools import combinations, combinations_with_replacement

from dyadlake.functions.game import PAYOFF_COLUMNS, Payoffs
from tests.support import START, make_call, make_manifest, match, rewrite_row

CODED_STRATEGIES = ["tit_for_tat", "joss", "grim_trigger"]
# The last two names sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRATEGIES = ["Zed", "llmish", "Ａ wide", "\U0001f98a fox"]
PERSONAS = ["llm_kind", "pavlov", "llm_sly"]
VERSION_1 = {"engine_version": 1, "llm_n_rounds": None, "ollama_model": None}

RUNS = {
    "001": {"strategies": CODED_STRATEGIES, "n_rounds": 2000},
    "002": {"strategies": CODED_STRATEGIES, "n_rounds": 2000},
    "003": {"strategies": CODED_STRATEGIES, "n_rounds": 2000},
    "seed=7": {"strategies": CODED_STRATEGIES, "n_rounds": 2000, "seed": 7},
    "no/seed": {"strategies": CODED_STRATEGIES, "n_rounds": 2000, "seed": None},
    "short": {"strategies": CODED_STRATEGIES, "n_rounds": 32},
    "solo": {
        "strategies": CODED_STRATEGIES,
        "n_rounds": 32,
        "include_self_play": False,
    },
    "costly": {
        "strategies": CODED_STRATEGIES,
        "n_rounds": 24,
        "payoff_sucker": -9,
        "payoff_punishment": -1,
    },
    "greedy": {
        "strategies": ["joss", "joss", "random"],
        "n_rounds": 33,
        "payoff_temptation": 6,
    },
    "exotic": {"strategies": EDGE_CASE_STRATEGIES, "n_rounds": 12},
    "models": {"strategies": PERSONAS, "n_rounds": 20, "llm_n_rounds": 26},
    "old": {"strategies": PERSONAS[:2], **VERSION_1},
    "garbled": {"strategies": ["pavlov"], "n_rounds": -3},
}
UNPLAYED_RUNS = {
    "000": {"strategies": CODED_STRATEGIES, "n_rounds": 2000},
    "empty": {"strategies": [], "payoff_reward": 5},
    "holes": {
        "strategies": ["joss", None, "llm_kind"],
        "created_at": START + timedelta(days=99),
    },
}
REASONS = [
    "They won't share, so I DEFECT.",
    "they shared 2 times: déjà vu",
    'Line one\nline "two" \\ \t\u2028 信頼 🤝',
    "[fallback:tit_for_tat] no_reply",
    " ",
    "",
    None,
]
REPLIES = [
    '{"action": "C", "reason": "fair"}',
    ' \n{"reason": " caf\\u00e9 \\ud83e\\udd1d ", "action": "D", "more": {"x": [1]}}\t',
    '{"action": "D"}',
    '{"action": "C", "reason": null}',
    '{"action": "C", "action": "D", "reason": 12}',
    '{"action": "D", "action": null}',
    '{"action": "D", "reason": {"z": [1.5, true], "a": "é"}}',
    json.dumps({"action": "C", "reason": "🤝" * 600}),
    '{"action": "c"}',
    '{"Action": "C"}',
    '{"action": ["C"]}',
    "{'action': 'C'}",
    '{"action": "C",}',
    '{"action": "C", "x": NaN}',
    '{"action": "C"} Hope that helps!',
    '{"action": "C"}]',
    '{"action": "C"},{"action": "D"}',
    '{"action": "C"}{"action": "D"}',
    '[{"action": "C"}]',
    '{"action": "C", "reason": "cut',
    "null",
    "",
    None,
]


def make_edge_case_tables():
    rng = random.Random(2025)
    manifests = [
        make_manifest(
            run_id,
            **{"created_at": START + timedelta(index // 2 * 2, 0, 7), **settings},
        )
        for index, (run_id, settings) in enumerate({**RUNS, **UNPLAYED_RUNS}.items())
    ]
    played_runs = [
        *manifests[: len(RUNS)],
        make_manifest("orphan", strategies=PERSONAS[:2]),
    ]
    rounds = [row for run in played_runs for row in _make_run_rows(rng, run)]
    rng.shuffle(rounds)
    llm_moves = [
        {"slot": slot, **row}
        for row in rounds
        for slot in "ab"
        if row[f"player_{slot}"].startswith("llm_") and row["round"] is not None
    ]
    return {
        "strategy_registry": _make_registry(),
        "run_manifests": manifests,
        "match_rounds": rounds,
        "move_log": rounds,
        "llm_decisions": _make_calls(rng, llm_moves),
        "model_replies": _make_replies(rng, llm_moves),
        "silver_attempts": _make_attempts(),
        "archive_files": _make_archive_files(manifests, rounds),
    }


def _make_archive_files(manifests, rounds):
    """Build two unordered part files per match, plus LLM call logs and missing or unexpected files."""
    valid = json.dumps({"slot": "a", "round": 1, "action": "C"})
    lines = [
        valid,
        None,
        valid,
        "",
        valid[:-1],
        valid.replace("1", '"1"'),
        valid.replace("C", "c"),
    ]
    files = [
        {
            "path": f"bronze/manifests/run_id={run['run_id']}/manifest.parquet",
            "manifest": run,
        }
        for run in manifests
    ]
    for run_id, match_id in sorted(
        {(row["run_id"], row["match_id"]) for row in rounds}
    ):
        match_rows = [
            row
            for row in rounds
            if (row["run_id"], row["match_id"]) == (run_id, match_id)
        ]
        partition_dir = f"bronze/rounds/run_id={run_id}/match_id={match_id}"
        files += [
            {"path": f"{partition_dir}/part-9.parquet", "rounds": match_rows[:20]},
            {
                "path": f"{partition_dir}/part-10.parquet",
                "rounds": [None, *match_rows[10:]],
            },
            {"path": f"{partition_dir}.bak/rounds.parquet", "rounds": match_rows[:1]},
        ]
    return files + [
        {"path": "bronze/manifests/run_id=orphan/manifest.parquet"},
        {"path": "bronze/rounds/run_id=001/match_id=50/rounds.parquet"},
        {
            "path": "bronze/llm_raw/run_id=001/match_id=007/decisions.jsonl",
            "lines": lines,
        },
        {
            "path": "bronze/llm_raw/run_id=001/match_id=1/decisions.jsonl\n",
            "lines": lines,
        },
        {
            "path": "bronze/llm_raw/run_id=orphan/match_id=0/decisions.jsonl",
            "lines": lines,
        },
    ]


def _random_actions(rng, length):
    """Generate both slots' actions from cooperating, defecting, alternating and mixed segments."""
    patterns = [
        ("C", "C"),
        ("C", "C"),
        ("D", "D"),
        ("CD", "DC"),
        ("D", "CCD"),
        ("CDD", "DCCDC"),
    ]
    a = b = ""
    while len(a) < length:
        (pattern_a, pattern_b), n = rng.choice(patterns), rng.randint(1, 14)
        a = a + (pattern_a * n)[:n]
        b = b + (pattern_b * n)[:n]
    return a[:length], b[:length]


def _make_run_rows(rng, run):
    run_id = run["run_id"]
    payoffs = Payoffs(*(run[name] for name in PAYOFF_COLUMNS))
    make_pairs = (
        combinations_with_replacement if run["include_self_play"] else combinations
    )
    schedule = list(enumerate(make_pairs(run["strategies"], 2)))
    if run_id == "exotic":
        schedule = [*schedule[:3], *schedule[5:], (99, ("Zed", "stray"))]
    played_at, rows = START, []
    for match_id, players in schedule:
        planned_rounds = (
            run["llm_n_rounds" if "llm_" in "".join(players) else "n_rounds"] or 6
        )
        length = (
            140
            if (run_id, match_id) in {("001", 1), ("models", 1)}
            else min(abs(planned_rounds), 36)
        )
        moves = _random_actions(
            random.Random(match_id) if run_id in ("001", "002") else rng, length
        )
        match_rows = match(
            *moves, *players, run_id=run_id, match_id=match_id, payoffs=payoffs
        )
        for row in match_rows:
            played_at += timedelta(
                seconds=rng.choice([0, 1, 1, 2, 40] * 9 + [300, 300.000001, 900])
            )
            row["played_at"] = played_at
            for slot, player in zip("ab", players):
                row[f"reasoning_{slot}"] = (
                    rng.choice(REASONS) if "llm_" in player else None
                )
        rows += match_rows if run_id == "short" else _corrupt_rows(rng, match_rows)
    return [{**row, **_corruption_overrides(row)} for row in rows]


def _corruption_overrides(row):
    """Return column overrides that corrupt an entire run, match slot or player."""
    if row["run_id"] == "garbled":
        return {"action_a": "?"}
    if (row["run_id"], row["match_id"]) == ("exotic", 1):
        return {"payoff_b": None}
    return {
        f"cumulative_{slot}": None for slot in "ab" if row[f"player_{slot}"] == "llmish"
    }


def _corrupt_rows(rng, match_rows):
    corruptions = [
        {"action_a": "c"},
        {"action_b": " C"},
        {"action_a": "\N{CYRILLIC CAPITAL LETTER ES}"},
        {"action_a": "CC", "action_b": ""},
        {"action_b": None},
        {"round": None},
        {"round": 0},
        {"round": -100},
        {"round": 99999},
        {"payoff_a": None},
        {"payoff_b": None},
        {"payoff_a": 17},
        {"cumulative_a": None},
        {"cumulative_b": -1},
        {"player_a": "Joss "},
    ]
    rows = []
    for row in match_rows:
        scenario = rng.choices(
            ["fine", "lost", "flawed", "copied", "redone"], [40, 1, 3, 1, 3]
        )[0]
        corrupted_row = {**row, **rng.choice(corruptions)}
        corrupted_rewrite = rewrite_row(row, **rng.choice(corruptions))
        rows += {
            "fine": [row],
            "lost": [],
            "flawed": [corrupted_row],
            "copied": [row, row],
            "redone": [
                corrupted_row,
                corrupted_rewrite,
                rewrite_row(row, action_b="D"),
            ],
        }[scenario]
    if (match_rows[0]["run_id"], match_rows[0]["match_id"]) == ("greedy", 2):
        rows += [match_rows[3]] * 200
    return rows


def _make_calls(rng, llm_moves):
    calls = []
    for call_seq, move in enumerate(llm_moves):
        slot, is_outage = (
            move["slot"],
            move["round"] % 40 > 17 or move["run_id"] == "old",
        )
        slot_values = {
            name: move[f"{name}_{slot}"] for name in ("player", "action", "reasoning")
        }
        record = make_call(
            call_seq,
            **{name: move[name] for name in ("run_id", "match_id", "slot", "round")},
            model=rng.choice(["tiny:1b"] * 5 + ["Tiny:1b"]),
            persona=slot_values["player"],
            response_raw=rng.choice(REPLIES),
            fallback=is_outage or rng.random() < 0.1,
            latency_ms=rng.choice(
                [None, float("nan"), float("inf")] + [rng.random()] * 9
            ),
            action=rng.choice([slot_values["action"] or ""] * 20 + ["D"]),
            reasoning=rng.choice([slot_values["reasoning"]] * 20 + ["", None]),
            called_at=move["played_at"],
        )
        calls += [record] * rng.choices([0, 1, 2], [1, 30, 2])[0]
    return calls


def _make_replies(rng, llm_moves):
    replies = []
    for reply_seq, move in enumerate(
        rng.choices(llm_moves, k=len(llm_moves)) + llm_moves[:1] * 70
    ):
        delay = timedelta(seconds=rng.choice([-1, 0, 0, 3, 600, 600.000001, 9000]))
        reply = {
            "reply_seq": reply_seq,
            "run_id": move["run_id"],
            "match_id": rng.choice([move["match_id"]] * 30 + [404]),
            "slot": rng.choice([move["slot"]] * 30 + ["A"]),
            "round": move["round"],
            "model": rng.choice(["trial:1b", "trial:3b"]),
            "response_raw": rng.choice(REPLIES[:3] * 5 + REPLIES),
            "replied_at": move["played_at"] + delay,
        }
        replies += [reply] * rng.choice([1, 1, 1, 2])
    return replies


def _make_attempts():
    history = [
        ("001", START),
        ("001", START),
        ("002", None),
        ("short", START),
        ("short", None),
        ("exotic", None),
        ("garbled", None),
        ("unknown", START),
    ]
    defaults = {"started_at": START, "rolling_window": 50, "bucket_size": 100}
    return [
        {**defaults, "run_id": run_id, "finished_at": end} for run_id, end in history
    ]


def _make_registry():
    def make_state_machine(*states):
        fields = ("p_cooperate", "next_cc", "next_cd", "next_dc", "next_dd")
        return [state and dict(zip(fields, state)) for state in states]

    valid_states = make_state_machine(
        (1.0, 1, 2, 1, 2), (0.0, 2, 0, 2, 0), (0.5, 0, 1, 0, 1)
    )
    invalid_states = make_state_machine((None, 1, None, -1, 7), (1.0, 0, 0, 2, 0), None)
    return [
        {"strategy": "tit_for_tat", "kind": "coded", "default_position": 1},
        {"strategy": "pavlov", "kind": "coded", "default_position": 1},
        {
            "strategy": "joss",
            "kind": "coded",
            "default_position": 0,
            "states": valid_states,
        },
        {"strategy": "llm_kind", "kind": "llm", "persona_text": "Be 100% kind.\n%s"},
        {"strategy": "llm_sly", "kind": "llm"},
        {"strategy": "Zed", "kind": "custom", "states": invalid_states},
        {"strategy": "llmish", "kind": "custom", "states": []},
    ]
