"""Audit jobs that validate logs against schedules, payoffs, rules and other logs."""

from pyspark.sql import DataFrame, SparkSession

from dyadlake.operators import backtests, call_audits, policies, reconciliation, scoring
from dyadlake.operators.spans import clean_spans, explode_spans
from dyadlake.plans.tables import enriched_runs, open_table, open_tables

BACKTEST_SUMMARY_SQL = """
    WITH proposals AS (
        SELECT rule, run_id, match_id, player_slot, first_player, first_round + place AS round,
               IF(getbit(defected, place) = 1, 'D', 'C') AS action,
               IF(getbit(mask, place) = 1, 'D', 'C') AS proposal
        FROM propose_spans(TABLE({spans}), in_order => true)
        LATERAL VIEW explode(proposed) AS rule, mask
        LATERAL VIEW explode(sequence(0, n_rounds - 1)) AS place
    )
    SELECT rule, run_id, match_id, player_slot, first_player AS player,
           count(*) AS n_moves, count_if(proposal = 'C') AS n_cooperate,
           count_if(proposal != action) AS n_differing,
           min(round) FILTER (WHERE proposal != action) AS first_differing_round
    FROM proposals GROUP BY rule, run_id, match_id, player_slot, first_player"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's ingested, retained and dropped row counts and whether Silver is pending."""
    tables = open_tables(
        spark, data_dir, "run_manifests", "match_rounds", "llm_decisions"
    )
    return reconciliation.load_summary(*tables, enriched_runs(spark, data_dir))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of every logged or scheduled match."""
    rounds, manifests = open_tables(spark, data_dir, "match_rounds", "run_manifests")
    return reconciliation.run_completeness(rounds, manifests)


def reproducibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reruns logged the same moves and report the first mismatch."""
    rounds, manifests = open_tables(spark, data_dir, "match_rounds", "run_manifests")
    return reconciliation.reproducibility_check(rounds, manifests)


def decision_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between LLM players' logged moves and their LLM calls."""
    rounds, calls = open_tables(spark, data_dir, "match_rounds", "llm_decisions")
    return reconciliation.decision_reconciliation(rounds, calls)


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid payoffs and cumulative scores in the logs."""
    return scoring.score_audit(
        *open_tables(spark, data_dir, "match_rounds", "run_manifests")
    )


def policy_audit(spark: SparkSession, data_dir: str, **chances: float) -> DataFrame:
    """Audit each move against the coded rule matching its player name; see `RuleProbabilities`."""
    rules = policies.build_coded_rules(policies.RuleProbabilities(**chances))
    return policies.policy_audit(open_table(spark, data_dir, "match_rounds"), rules)


def custom_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the moves of user-defined players against their state machines."""
    rounds, registry = open_tables(spark, data_dir, "match_rounds", "strategy_registry")
    return policies.custom_policy_audit(rounds, registry)


def policy_cross_audit(
    spark: SparkSession, data_dir: str, **chances: float
) -> DataFrame:
    """Measure how well each coded rule fits each player's moves; see `RuleProbabilities`."""
    rules = policies.build_coded_rules(policies.RuleProbabilities(**chances))
    return policies.policy_cross_audit(
        open_table(spark, data_dir, "match_rounds"), rules
    )


def rule_parameter_estimates(
    spark: SparkSession, data_dir: str, **chances: float
) -> DataFrame:
    """Check each run's moves against the specified `generosity`, `sneak_rate` and `p_cooperate`."""
    rounds = open_table(spark, data_dir, "match_rounds")
    return policies.rule_parameter_estimates(
        rounds, policies.RuleProbabilities(**chances)
    )


def prompt_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history in each logged prompt against the preceding logged moves."""
    calls, rounds = open_tables(spark, data_dir, "llm_decisions", "match_rounds")
    return call_audits.prompt_history_audit(calls, rounds)


def backtest_rules(
    spark: SparkSession,
    data_dir: str,
    rules: backtests.Rules = backtests.CANDIDATE_RULES,
    text: str = BACKTEST_SUMMARY_SQL,
) -> DataFrame:
    """Backtest candidate strategies on every logged side and report where their moves differ.

    `text` is a SQL query that applies `rules` to `{moves}` (the clean moves) or `{spans}` (the same
    moves packed into ordered spans); see `operators.backtests`.
    """
    backtests.register_rules(spark, rules)
    spans = clean_spans(open_table(spark, data_dir, "match_rounds"), in_order=True)
    return spark.sql(text, moves=explode_spans(spans), spans=spans)
