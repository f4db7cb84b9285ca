"""Tests for auditing moves against coded rules, state machines and user-defined rules."""

import pytest
from pyspark.sql import functions as F

from dyadlake.operators.policies import (
    RuleRegistry,
    RuleProbabilities,
    build_coded_rules,
    policy_audit,
    rule_parameter_estimates,
)
from dyadlake.plans import audits
from tests.support import (
    assert_same_rows,
    clean_sides,
    column,
    duckdb_rows,
    make_input_df,
    match,
    records,
    session_settings,
)

OWN, THEIRS = "CCDDCC", "CDDCCC"
COOPERATION_PROBABILITIES = {
    "always_cooperate": [1, 1, 1, 1, 1, 1],
    "always_defect": [0, 0, 0, 0, 0, 0],
    "tit_for_tat": [1, 1, 0, 0, 1, 1],
    "suspicious_tit_for_tat": [0, 1, 0, 0, 1, 1],
    "generous_tit_for_tat": [1, 1, 0.1, 0.1, 1, 1],
    "tit_for_two_tats": [1, 1, 1, 0, 1, 1],
    "grim_trigger": [1, 1, 0, 0, 0, 0],
    "pavlov": [1, 1, 0, 1, 0, 1],
    "joss": [0.9, 0.9, 0, 0, 0.9, 0.9],
    "random": [0.5] * 6,
    "Joss": [None] * 6,
}


@pytest.fixture
def rounds(spark):
    return make_input_df(spark, "match_rounds", match(OWN, THEIRS))


def slot_a_values(audit_df, column_name):
    return column(audit_df.where("player_slot = 'a'"), column_name, "match_id", "round")


def test_coded_rules_match_truth_tables(spark):
    rows = [
        row
        for n, name in enumerate(COOPERATION_PROBABILITIES)
        for row in match(OWN, THEIRS, name, match_id=n)
    ]
    audit_df = policy_audit(make_input_df(spark, "match_rounds", rows))
    assert slot_a_values(audit_df, "p_cooperate") == [
        p for probs in COOPERATION_PROBABILITIES.values() for p in probs
    ]


def test_move_conforms_unless_probability_is_zero(rounds):
    audit_df = RuleRegistry().audit(rounds, "tit_for_two_tats")
    assert slot_a_values(audit_df, "conforms") == [True, True, False, True, True, True]


def test_unknown_rule_raises_and_lists_valid_names(spark, rounds, odd):
    registry = RuleRegistry(
        make_input_df(spark, "strategy_registry", odd["strategy_registry"])
    )
    with pytest.raises(
        ValueError, match="'llmish'.*Zed, always_cooperate, .*tit_for_two_tats"
    ):
        registry.audit(rounds, "llmish")


def test_registered_state_machine_can_audit_any_player(spark, rounds, odd):
    registry = RuleRegistry(
        make_input_df(spark, "strategy_registry", odd["strategy_registry"])
    )
    assert slot_a_values(registry.audit(rounds, "Zed"), "p_cooperate") == [
        None,
        1,
        None,
        None,
        None,
        1,
    ]


def test_custom_column_and_python_rules_are_equivalent(rounds):
    def equalize_defections(history):
        return F.when(
            history.own_defections() < history.their_defections(), 0
        ).otherwise(1)

    registry = RuleRegistry()
    registry.register("even", equalize_defections)
    registry.register_function(
        "even_py", lambda own, opponent: own.count("D") >= opponent.count("D")
    )
    assert slot_a_values(registry.audit(rounds, "even"), "p_cooperate") == [
        1,
        1,
        0,
        0,
        1,
        1,
    ]
    assert_same_rows(
        records(registry.audit(rounds, "even_py")),
        records(registry.audit(rounds, "even")),
    )


def test_python_rule_receives_full_histories_for_oversized_match(spark, tight_limits):
    def full_history_rule(own, opponent):
        return (opponent.count("D") + own[-70:].count("C") + ("D" in own)) / (
            2 * len(own) + 1
        )

    own, opponent = "CCD" * 50, "DCCCC" * 30
    rows = match(own, opponent)
    registry = RuleRegistry()
    registry.register_function("long", full_history_rule)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        audit_df = registry.audit(
            make_input_df(spark, "match_rounds", rows + rows[:1] * 200), "long"
        )
        assert slot_a_values(audit_df, "p_cooperate") == [
            full_history_rule(own[:n], opponent[:n]) for n in range(150)
        ]


def test_python_rule_cannot_mutate_histories(rounds):
    def mutating_rule(own, opponent):
        opponent[:].clear()
        return len(opponent) / 10 + hasattr(opponent, "append")

    registry = RuleRegistry()
    registry.register_function("meddle", mutating_rule)
    assert slot_a_values(registry.audit(rounds, "meddle"), "p_cooperate") == [
        n / 10 for n in range(6)
    ]


def test_coded_rule_probabilities_are_configurable(spark):
    rule_names = ["generous_tit_for_tat", "joss", "random"]
    rows = [
        row
        for n, name in enumerate(rule_names)
        for row in match("CC", "DC", name, match_id=n)
    ]
    audit_df = policy_audit(
        make_input_df(spark, "match_rounds", rows),
        build_coded_rules(RuleProbabilities(0.3, 0.25, 1)),
    )
    assert slot_a_values(audit_df, "p_cooperate") == [1, 0.3, 0.75, 0, 1, 1]
    with pytest.raises(ValueError, match="sneak_rate"):
        RuleProbabilities(sneak_rate=1.5)


def test_probabilities_are_estimated_from_applicable_moves(spark):
    rows = match("CDDD", "DDCC", "generous_tit_for_tat") + match(
        "DCDC", "CDCC", "joss", match_id=1
    )
    estimates_df = rule_parameter_estimates(
        make_input_df(spark, "match_rounds", rows), RuleProbabilities(0.9)
    )
    generous, joss = records(estimates_df, "player")
    assert (generous["n_trials"], generous["n_events"], generous["low"]) == (2, 0, 0)
    assert generous["high"] == pytest.approx(3.29**2 / (2 + 3.29**2))
    assert (joss["n_trials"], joss["n_events"]) == (3, 1)
    assert (generous["plausible"], joss["plausible"]) == (False, True)


def expected_trace(rows, states):
    state_index = 0
    for row in rows:
        state = states[state_index] or {}
        p_cooperate = state.get("p_cooperate")
        nonconforming_p = 0 if row["action"] == "C" else 1
        yield {
            **{
                key: row[key]
                for key in ("run_id", "match_id", "player_slot", "round", "action")
            },
            "rule": rows[0]["player"],
            "state": state_index,
            "p_cooperate": p_cooperate,
            "conforms": None if p_cooperate is None else p_cooperate != nonconforming_p,
        }
        next_index = state.get(f"next_{row['action']}{row['opponent_action']}".lower())
        state_index = next_index if next_index in range(len(states)) else state_index


def test_state_machine_traces_match_reference_implementation(spark, any_dir):
    registry_rows = duckdb_rows(any_dir, "FROM strategy_registry")
    state_machines = {
        row["strategy"]: row["states"] for row in registry_rows if row["states"]
    }
    expected = []
    for rows in clean_sides(any_dir).values():
        if rows[0]["player"] in state_machines:
            expected += expected_trace(rows, state_machines[rows[0]["player"]])
    assert expected
    assert_same_rows(records(audits.custom_policy_audit(spark, any_dir)), expected)
