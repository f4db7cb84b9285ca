"""Jobs that analyse the prompts, replies, failures and stated reasons of LLM players."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dyadlake.functions.game import is_model_player
from dyadlake.lake import Lake
from dyadlake.lake.replays import CallPolicy
from dyadlake.operators import call_audits, calls, prompts, replies
from dyadlake.operators.cleaning import filter_matches_by_player
from dyadlake.operators.enrichment import enrich_rounds
from dyadlake.operators.history import RECENT_MOVES
from dyadlake.plans.tables import open_table, open_tables
from dyadlake.sources.model_server import ChatClient


def _open_prompt_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return open_tables(
        spark, data_dir, "move_log", "run_manifests", "strategy_registry"
    )


def render_prompts(
    spark: SparkSession, data_dir: str, recent_moves: int = RECENT_MOVES
) -> DataFrame:
    """Render the system and user prompts for every live move made by a persona."""
    rendered = prompts.render_prompts(
        *_open_prompt_inputs(spark, data_dir), recent_moves
    )
    return rendered.select(*prompts.MOVE_KEYS, "persona", "system_text", "prompt")


def history_window_tradeoff(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (3, 10, 40, 100)
) -> DataFrame:
    """Compare prompt size with the amount of truncated history for each history window size."""
    return prompts.history_window_tradeoff(
        *_open_prompt_inputs(spark, data_dir), windows
    )


def live_model_replay(
    spark: SparkSession,
    data_dir: str,
    root: str,
    url: str,
    model: str,
    recent_moves: int = RECENT_MOVES,
    **policy: float,
) -> DataFrame:
    """Replay the prompts against `model` served at `url`, and compare all models replayed so far.

    Extra keyword arguments, such as `tries` and `requests_per_second`, are passed to `CallPolicy`.
    """
    rendered = prompts.render_prompts(
        *_open_prompt_inputs(spark, data_dir), recent_moves
    )
    replays = Lake(spark, root).replays
    replays.ask(rendered, model, lambda: ChatClient(url), CallPolicy(**policy))
    return replays.compare()


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trial reply into an action and a reason, or mark it as a fallback."""
    return replies.parse_model_replies(
        *open_tables(spark, data_dir, "model_replies", "move_log")
    )


def replay_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial model's agreement rate with the persona's original moves."""
    return replies.replay_agreement(
        *open_tables(spark, data_dir, "model_replies", "move_log")
    )


def model_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often identical, seeded requests returned the same move and the same reply."""
    tables = open_tables(spark, data_dir, "llm_decisions", "run_manifests")
    return call_audits.model_repeatability(*tables)


def fallback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model call count and fallback rate for each run."""
    return calls.fallback_stats(open_table(spark, data_dir, "llm_decisions"))


def fallback_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive model call failures in each run."""
    return calls.fallback_outages(open_table(spark, data_dir, "llm_decisions"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per model and persona."""
    return calls.latency_quantiles(open_table(spark, data_dir, "llm_decisions"))


def model_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's planned model calls and estimate their duration in minutes."""
    return calls.model_time_budget(
        *open_tables(spark, data_dir, "run_manifests", "llm_decisions")
    )


def reason_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms associated with defection in each persona's stated reasons."""
    return calls.reason_terms(open_table(spark, data_dir, "llm_decisions"))


def persona_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cooperation and forgiveness per model and persona, separating fallback moves."""
    rounds, manifests = open_tables(spark, data_dir, "match_rounds", "run_manifests")
    return calls.persona_behaviour(
        enrich_rounds(filter_matches_by_player(rounds, is_model_player)), manifests
    )
