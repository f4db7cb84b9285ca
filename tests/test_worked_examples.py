"""Test report jobs on small synthetic logs against hand-computed expected values."""

from datetime import timedelta

import pytest

from dyadlake.functions.game import PAYOFF_COLUMNS, Payoffs
from dyadlake.plans.catalog import JOBS
from tests.support import (
    START,
    assert_same_rows,
    make_call,
    make_manifest,
    match,
    records,
    run_concurrently,
    write_tables,
)

EXAMPLES = {}


def register_example(job, columns, *expected, **tables):
    """Register the input `tables` and expected output for `job`.

    Each expected row is a tuple of values for the space-separated `columns`. Row order is ignored.
    """
    EXAMPLES[job] = tables, [
        dict(zip(columns.split(), row, strict=True)) for row in expected
    ]


def make_tournament_tables(*runs):
    """Build `run_manifests` and `match_rounds` for runs with a single x vs. y match.

    Each run is a tuple of (run ID, x's moves, y's moves, manifest settings).
    """
    manifests = [make_manifest(run_id, **settings) for run_id, _, _, settings in runs]
    rounds = []
    for (run_id, x_moves, y_moves, _), manifest in zip(runs, manifests):
        payoffs = Payoffs(*(manifest[name] for name in PAYOFF_COLUMNS))
        rounds += match(x_moves, y_moves, run_id=run_id, payoffs=payoffs)
    return {"run_manifests": manifests, "match_rounds": rounds}


def make_payoffs(*points):
    return dict(zip(PAYOFF_COLUMNS, points))


VERSION_1 = {"engine_version": 1, "llm_n_rounds": None, "ollama_model": None}
WITH_MODEL = {"strategies": ["llm_kind", "x", "y"]}

# In run a, x wins 5 to 0. In run b, which is older, both get 3. In run c, y wins 5 to 0.
THREE_SEEDS = make_tournament_tables(
    ("a", "D", "C", {"seed": 1}),
    ("b", "C", "C", {"seed": 2, "created_at": START - timedelta(days=1)}),
    ("c", "C", "D", {"seed": None}),
)

register_example(
    "cooperation_surplus",
    "run_id n_moves mutual_coop_rate mutual_defection_rate avg_payoff surplus",
    ("mixed", 8, 0.5, 0.25, 19 / 8, (19 / 8 - 1) / 2),
    ("flat", 2, 1.0, 0.0, 1.0, None),
    **make_tournament_tables(
        ("mixed", "CCDD", "CCDC", {}), ("flat", "C", "C", {"payoff_reward": 1})
    ),
)
register_example(
    "betrayal_recovery",
    "player n_breaches n_repaired repair_rate mean_rounds_to_repair",
    ("x", 2, 1, 0.5, 3.0),
    match_rounds=match("CCCDCCCC", "DCDDDCDD"),
)
register_example(
    "endgame_effect",
    "player n_before n_final coop_before coop_final coop_drop",
    ("x", 2, 2, 1.0, 0.5, 0.5),
    ("y", 2, 2, 0.0, 1.0, -1.0),
    **make_tournament_tables(
        ("long", "C" * 19 + "DD", "D" * 18 + "CCD", {"n_rounds": 20}),
        ("short", "D" * 9, "D" * 9, {"n_rounds": 9}),
    ),
)
register_example(
    "model_time_budget",
    "run_id planned_calls avg_latency_ms minutes",
    ("self", 20, 3000.0, 1.0),
    ("untried", 10, None, None),
    run_manifests=[
        make_manifest("coded"),
        make_manifest("self", **WITH_MODEL),
        make_manifest(
            "untried", **WITH_MODEL, include_self_play=False, ollama_model="new:1b"
        ),
    ],
    llm_decisions=[
        make_call(n, latency_ms=[1000, 5000, None][n]) for n in (0, 0, 1, 2)
    ],
)
register_example(
    "one_factor_studies",
    "factor group_id n_levels n_runs fewest_seeds replicated",
    ("payoffs", "a", 2, 3, 1, False),
    ("model", "d", 2, 2, 1, False),
    run_manifests=[
        make_manifest("a"),
        make_manifest("b", ollama_model="unused:1b"),
        make_manifest("c", **VERSION_1, payoff_temptation=4),
        make_manifest("d", **WITH_MODEL),
        make_manifest("e", **WITH_MODEL, ollama_model="other:1b"),
    ],
)
register_example(
    "payoff_regime",
    "run_id regime",
    ("classic", "valid"),
    ("turns_pay_the_same", "greed_trap"),
    ("tie", "wrong_order"),
    run_manifests=[
        make_manifest("classic"),
        make_manifest("turns_pay_the_same", **make_payoffs(3, 6, 0, 1)),
        make_manifest("tie", **make_payoffs(3, 5, 1, 1)),
    ],
)
register_example(
    "run_labels",
    "n_players roster_text long_label short_label",
    (
        2,
        "x · y",
        "1-abcdefgh · seed 42 · 8 rounds · T5/R3/P1/S0 · 2 players",
        "seed=42 T=5 [abcdefgh]",
    ),
    run_manifests=[make_manifest("1-abcdefgh")],
)
register_example(
    "ordered_gold",
    "table_name position player",
    *(("tournament_summary", 1, "y"), ("tournament_summary", 2, "x")),
    *(("forgiveness_index", 1, "x"), ("forgiveness_index", 2, "y")),
    *(("matchup_matrix", 1, "x"), ("matchup_matrix", 2, "y")),
    *(("behavioral_drift", 1, "x"), ("behavioral_drift", 2, "y")),
    *(("cross_run_summary", 1, "x"), ("cross_run_summary", 2, "y")),
    ("run_catalog", 1, None),
    **make_tournament_tables(("r", "CD", "DD", {})),
)
register_example(
    "seed_stability",
    "group_id player n_runs best_rank worst_rank rank_spread stable",
    ("a", "x", 2, 1, 1, 0, True),
    ("a", "y", 2, 1, 2, 1, True),
    **THREE_SEEDS,
)
register_example(
    "mean_rank_order",
    "position player n_runs mean_rank",
    (1, "x", 3, 4 / 3),
    (2, "y", 3, 4 / 3),
    **THREE_SEEDS,
)
register_example(
    "latest_run_leaderboard",
    "scope run_id player rank",
    *(
        (scope, "c", *standing)
        for scope in ("any", "classic")
        for standing in (("y", 1), ("x", 2))
    ),
    **THREE_SEEDS,
)
register_example(
    "rank_pivot",
    "player n_runs ranks",
    ("x", 3, [1, 1, 2]),
    ("y", 3, [1, 2, 1]),
    **THREE_SEEDS,
)
register_example(
    "distinct_players",
    "run_id players n_players",
    ("r", ["X", "x", "y"], 3),
    match_rounds=[
        *match("C", "C"),
        *match("C", "C", "X", match_id=1),
        *match("?", "C", "z", match_id=2),
    ],
)
register_example(
    "forgiveness_vs_score",
    "player betrayal_responses forgiveness_rate total_score avg_score_per_round rank",
    ("x", 2, 0.5, 1, 1 / 3, 2),
    ("y", 0, None, 11, 11 / 3, 1),
    **make_tournament_tables(("r", "CCD", "DDD", {})),
)
register_example(
    "horizon_sweep",
    "player n_rounds avg_score_per_round mean_rank shorter_n_rounds shorter_score_per_round",
    ("x", 1, 5.0, 1.0, None, None),
    ("y", 1, 0.0, 2.0, None, None),
    ("x", 2, 3.0, 1.0, 1, 5.0),
    ("y", 2, 0.5, 2.0, 1, 0.0),
    **make_tournament_tables(
        ("a", "D", "C", {"n_rounds": 1}),
        ("b", "DD", "CD", {"n_rounds": 2}),
        ("alone", "C", "C", {"seed": 7}),
    ),
)
register_example(
    "self_play_effect",
    "player score_with score_without rank_with rank_without",
    ("x", 3.0, 0.0, 1.0, 2.0),
    ("y", 3.0, 5.0, 1.0, 1.0),
    **make_tournament_tables(
        ("a", "C", "C", {"seed": None}),
        ("b", "C", "D", {"seed": None, "include_self_play": False}),
        ("alone", "C", "C", {}),
    ),
)
register_example(
    "payoff_sweep",
    "payoff_temptation player regime n_runs n_first avg_score_per_round coop_rate forgiveness_rate",
    (5, "x", "valid", 2, 2, 3.5, 0.75, None),
    (5, "y", "valid", 2, 1, 2.25, 1.0, 1.0),
    (9, "x", "greed_trap", 1, 1, 9.0, 0.0, None),
    (9, "y", "greed_trap", 1, 0, 0.0, 1.0, None),
    **make_tournament_tables(
        ("a", "DC", "CC", {}),
        ("b", "C", "C", {}),
        ("c", "D", "C", {"payoff_temptation": 9}),
    ),
)
register_example(
    "matchup_flips",
    "player score_per_round baseline_score_per_round pays_off flipped",
    ("x", 3.0, 2.5, True, True),
    ("y", 3.0, 2.5, True, True),
    **make_tournament_tables(
        ("a", "CD", "DC", {}), ("b", "CD", "DC", {"payoff_temptation": 6})
    ),
)
register_example(
    "roster_composition",
    "player pool n_runs avg_score_per_round",
    *(("x", "nice", 1, 3.0), ("x", "mixed", 1, 5.0), ("x", "hostile", 1, 1.0)),
    *(("y", "nice", 1, 3.0), ("y", "mixed", 1, 0.0), ("y", "hostile", 1, 1.0)),
    **make_tournament_tables(
        ("a", "C", "C", {}),
        ("b", "D", "C", {"strategies": ["x", "y", "joss"]}),
        ("half", "D", "D", {"strategies": ["x", "y", "joss", "random"]}),
        ("other_payoffs", "C", "D", {"payoff_reward": 4}),
    ),
)
register_example(
    "run_completeness",
    "match_id status planned_rounds n_present first_missing_round",
    (0, "complete", 3, 3, None),
    (1, "incomplete", 3, 2, 2),
    (2, "missing", 3, 0, 1),
    (9, "unplanned", 0, 0, None),
    run_manifests=[make_manifest(n_rounds=3)],
    match_rounds=[
        *match("CCCC", "CCCC", "x", "x"),
        *match("C?C", "CCC", match_id=1),
        *match("C", "C", match_id=9),
    ],
)
register_example(
    "reproducibility_check",
    "run_id baseline_run_id n_shared n_different n_unshared first_round reproduced",
    ("b", "a", 4, 0, 2, None, True),
    ("c", "a", 6, 2, 0, 2, False),
    **make_tournament_tables(
        ("a", "CCC", "CDC", {}),
        ("b", "CC", "CD", {}),
        ("c", "CDD", "CDC", {}),
        ("reseeded", "D", "D", {"seed": 1}),
    ),
)
register_example(
    "decision_reconciliation",
    "round problem n_calls",
    *((2, "no_decision", 0), (3, "action_differs", 1), (4, "reasoning_differs", 1)),
    *((5, "called_again", 2), (6, "no_move", 1)),
    match_rounds=match("CCDCC", "CCCCC", "llm_kind"),
    llm_decisions=[make_call(9, round=4)]
    + [
        make_call(n, round=round_num, reasoning=None)
        for n, round_num in enumerate([1, 3, 5, 5, 6])
    ]
    * 2,
)
register_example(
    "fallback_stats",
    "run_id n_decisions n_fallbacks fallback_rate",
    ("r", 2, 1, 0.5),
    llm_decisions=[make_call(1, fallback=True)] * 3 + [make_call(2)],
)
register_example(
    "fallback_outages",
    "first_call_seq n_calls recovered",
    (5, 5, True),
    (11, 6, False),
    llm_decisions=[
        make_call(n, fallback=flag == "F") for n, flag in enumerate("FFFF.FFFFF.FFFFFF")
    ]
    * 2,
)
register_example(
    "persona_behaviour",
    "model player n_moves n_fallbacks coop_rate betrayal_responses forgiveness_rate",
    ("tiny:1b", "llm_kind", 4, 1, 2 / 3, 2, 0.5),
    run_manifests=[make_manifest()],
    match_rounds=[
        {
            **row,
            "reasoning_a": (
                "[fallback:tit_for_tat] no_reply" if row["round"] == 2 else None
            ),
        }
        for row in match("CDCD", "DDDD", "llm_kind")
    ],
)
register_example(
    "reason_terms",
    "position term n_decisions n_defections",
    (1, "revenge", 5, 5),
    (2, "for", 9, 5),
    llm_decisions=[
        make_call(n, action="D", reasoning="For REVENGE, revenge!") for n in range(5)
    ]
    + [make_call(n, reasoning="for peace") for n in range(5, 9)]
    + [make_call(9, reasoning="peace", fallback=True)],
)
register_example(
    "echo_feuds",
    "start_round end_round n_rounds first_defector next_moves",
    (2, 5, 4, "b", "CC"),
    match_rounds=match("CCDCDCDCD", "CDCDCCCDC"),
)
register_example(
    "defection_lock_in",
    "player lock_round n_locked provoked n_offers_refused",
    ("x", 2, 10, True, 1),
    match_rounds=match("C" + "D" * 10, "DC" + "D" * 9),
)
register_example(
    "strategy_traits",
    "player opening_coop_rate nice_rate retaliation_rate peace_rate",
    ("x", 1.0, 1.0, 1.0, 1.0),
    ("y", 0.0, 0.0, 0.0, 0.0),
    match_rounds=match("CDCC", "DCCD"),
)
register_example(
    "memory_one_profile",
    "player n_cc n_cd n_dc n_dd p_cc p_cd p_dc",
    ("x", 2, 1, 0, 0, 1.0, 0.0, None),
    ("y", 2, 0, 1, 0, 0.5, None, 1.0),
    match_rounds=match("CCCD", "CCDC"),
)
register_example(
    "drift_change_points",
    "player change_round n_before n_after coop_before coop_after",
    ("x", 6, 5, 15, 1.0, 0.0),
    match_rounds=match("C" * 5 + "D" * 15, "C" * 20),
)
register_example(
    "best_responses",
    "opponent best_payoff best_players self_payoff is_equilibrium",
    ("x", 3.0, ["x", "y"], 3.0, True),
    ("y", 0.5, ["x"], None, None),
    match_rounds=match("C", "C", "x", "x") + match("CD", "DD", match_id=1),
)
register_example(
    "history_window_tradeoff",
    "history_window n_prompts n_cut n_hidden_defections",
    *((3, 13, 9, 9), (10, 13, 2, 2), (40, 13, 0, 0), (100, 13, 0, 0)),
    run_manifests=[make_manifest()],
    move_log=match("C" * 13, "D" + "C" * 12, "llm_kind"),
    strategy_registry=[
        {"strategy": "llm_kind", "kind": "llm", "persona_text": "Be kind."}
    ],
)
register_example(
    "match_transcripts",
    "round action_a prompt_a action_b prompt_b",
    (1, "D", "first", "C", None),
    (2, None, None, None, ""),
    match_rounds=match("D?", "CC") + match("C", "C", match_id=1),
    llm_decisions=[
        make_call(2, prompt="again"),
        make_call(1, prompt="first"),
        make_call(3, slot="b", round=2, prompt=""),
    ],
)
register_example(
    "register_runs",
    "request_id status run_id seed n_matches",
    (1, "accepted", "20250310T000000-0000abcd", 7, 1),
    (2, "unknown_strategy", None, None, None),
    run_requests=[
        {
            "request_id": n,
            "submitted_at": START,
            "run_suffix": "0000abcd",
            "config_json": config,
        }
        for n, config in [
            (1, '{"seed": 7}'),
            (1, '{"seed": 7}'),
            (2, '{"strategies": ["X"]}'),
        ]
    ],
    strategy_registry=[{"strategy": "x", "kind": "coded", "default_position": 0}],
)
register_example(
    "decision_log_load",
    "line_seq status slot round",
    *((0, "ok", "b", 4), (1, "bad_type", None, None), (2, "blank", None, None)),
    decision_lines=[
        {"line_seq": n, "run_id": "r", "match_id": 0, "line": line}
        for n, line in enumerate(
            ['{"slot":"b","round":4,"action":"D"}', '{"round":"4"}', " "]
        )
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    data_dirs = {
        job: write_tables(base_dir / job, tables)
        for job, (tables, _) in EXAMPLES.items()
    }

    def run_job(session, job):
        _, expected = EXAMPLES[job]
        return records(JOBS[job](session, data_dirs[job]).select(*expected[0]))

    return run_concurrently(spark, run_job, EXAMPLES)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][1])
