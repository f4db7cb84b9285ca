"""Audits of logged model calls for prompt correctness and response repeatability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import PAYOFF_COLUMNS
from dyadlake.functions.text import format_template
from dyadlake.operators.calls import deduplicate_calls
from dyadlake.operators.history import RECENT_MOVES, HistoryColumns, with_past
from dyadlake.operators.prompts import MOVE_KEYS, percent
from dyadlake.operators.skew import join_lookup, join_runs
from dyadlake.schemas import MATCH_KEYS
from dyadlake.sources.scratch import materialize

# Prompt templates as they appear in the tournament engine's log.
LOGGED_OPENING_PROMPT = "Turn 1. The other side is a stranger. Answer as JSON."
LOGGED_PROMPT_TEMPLATE = (
    "Turn {round}.\nSeen lately: {recent}\nShare of C: them {their_share}%, you {own_share}%.\n"
    "Turn before: you {own}, them {theirs}.\nAnswer as JSON."
)


def _history_columns(history: HistoryColumns, recent_moves: int) -> dict[str, Column]:
    """Build structs holding the prompt inputs as of `before` and `after` each move."""
    action = F.col("action")
    opponent_action = F.col("opponent_action")
    before = {
        "n_moves": history.n_moves,
        "own_defections": history.own_defections(),
        "their_defections": history.their_defections(),
        "recent": history.their_recent(recent_moves),
        "own": history.own(),
        "theirs": history.theirs(),
    }
    after = {
        "n_moves": before["n_moves"] + 1,
        "own_defections": before["own_defections"] + (action == "D").cast("int"),
        "their_defections": before["their_defections"]
        + (opponent_action == "D").cast("int"),
        "recent": F.right(
            F.concat(before["recent"], opponent_action), F.lit(recent_moves)
        ),
        "own": action,
        "theirs": opponent_action,
    }
    return {
        name: F.struct(*(value.alias(field) for field, value in fields.items()))
        for name, fields in {"before": before, "after": after}.items()
    }


def _render_prompt(history: Column, opening_prompt: str, template: str) -> Column:
    n_moves = history["n_moves"]
    rendered = format_template(
        template,
        own_share=percent((n_moves - history["own_defections"]) / n_moves),
        their_share=percent((n_moves - history["their_defections"]) / n_moves),
        **{name: history[name] for name in ("recent", "own", "theirs")},
    )
    return F.when(n_moves > 0, rendered).otherwise(opening_prompt)


def prompt_history_audit(
    calls: DataFrame,
    rounds: DataFrame,
    recent_moves: int = RECENT_MOVES,
    opening_prompt: str = LOGGED_OPENING_PROMPT,
    template: str = LOGGED_PROMPT_TEMPLATE,
) -> DataFrame:
    """Check each distinct call against an `expected_prompt` built from its prior clean rounds.

    `status` is 'unverifiable' if a prior round of that side is missing or the call's round is below
    1. Otherwise it is 'ok', 'stale' if the prompt omits only the latest prior round, or 'wrong'.
    """
    match_keys = materialize(calls.select(*MATCH_KEYS).distinct())
    match_rounds = join_lookup(
        rounds.where("round >= 1"), match_keys, MATCH_KEYS, "left_semi"
    )
    moves = with_past(
        match_rounds, lambda history: _history_columns(history, recent_moves)
    )
    gapless = moves.where("after.n_moves = round").selectExpr(
        *MATCH_KEYS,
        "player_slot AS slot",
        "bigint(round) + 1 AS round",
        "before",
        "after",
    )
    joined = deduplicate_calls(calls, *MOVE_KEYS, "prompt").join(
        gapless, list(MOVE_KEYS), "left"
    )

    fresh, stale = (
        _render_prompt(F.col(c), opening_prompt, template) for c in ("after", "before")
    )
    expected = F.col("expected_prompt")
    prompt = F.col("prompt")
    status = F.when(expected.isNull(), "unverifiable").when(prompt == expected, "ok")
    status = status.when(prompt == stale, "stale").otherwise("wrong").alias("status")
    is_verifiable = F.expr("round = 1 OR after IS NOT NULL")
    with_expected = joined.withColumn("expected_prompt", F.when(is_verifiable, fresh))
    return with_expected.select("call_seq", *MOVE_KEYS, status, expected)


def model_repeatability(calls: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compute pairwise agreement between calls with identical requests, per model and persona.

    A request is identified by prompt, match, slot, and the run's seed and payoffs. Fallbacks,
    invalid actions and unseeded runs are excluded. Pair counts are derived from group sizes to
    avoid a self-join.
    """

    def pairs_sql(count: str) -> str:
        return f"({count}) * ({count} - 1) div 2"

    group_keys = ("model", "persona")
    inputs = ("prompt", "match_id", "slot")
    valid = calls.where("NOT fallback AND action IN ('C', 'D')")
    seeded_runs = manifests.where("seed IS NOT NULL").select(
        "run_id", "seed", *PAYOFF_COLUMNS
    )
    deduped = deduplicate_calls(
        valid, "run_id", *group_keys, *inputs, "action", "response_raw"
    )
    request_keys = (*group_keys, *inputs, "seed", *PAYOFF_COLUMNS)
    responses = join_runs(deduped, seeded_runs, log=valid).groupBy(
        *request_keys, "response_raw"
    )
    responses = responses.agg(
        F.expr("count(*) AS n"), F.expr("count_if(action = 'C') AS n_c")
    )
    requests = responses.groupBy(*request_keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n_c) AS n_c"),
        F.expr(f"sum({pairs_sql('n')}) AS alike"),
    )
    counts = requests.groupBy(*group_keys).agg(
        F.expr("sum(n) AS n_calls"),
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(n > 1) AS n_repeated"),
        F.expr(f"sum({pairs_sql('n')}) AS n_pairs"),
        F.expr(f"sum({pairs_sql('n_c')} + {pairs_sql('n - n_c')}) AS n_same_action"),
        F.expr("sum(alike) AS n_same_reply"),
    )
    return counts.withColumn(
        "action_agreement", F.try_divide("n_same_action", "n_pairs")
    )
