"""Prompt rendering for logged persona moves, and batch inference over the prompts."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import ACTIONS, PAYOFF_COLUMNS
from dyadlake.functions.literals import is_one_of
from dyadlake.functions.text import format_template
from dyadlake.operators.cleaning import filter_matches_by_player
from dyadlake.operators.history import (
    RECENT_MOVES,
    HistoryColumns,
    pre_move_features,
    live_moves_with_past,
)
from dyadlake.operators.replies import with_decision, with_parsed_reply
from dyadlake.operators.skew import collect_bounded, join_lookup, join_runs
from dyadlake.schemas import MATCH_KEYS
from dyadlake.settings import require_positive
from dyadlake.sources.batches import BatchTable
from dyadlake.sources.model_server import (
    ModelClient,
    ModelRequest,
    RateLimiter,
    TrackedRequest,
)
from dyadlake.sources.scratch import materialize, new_scratch_path

MOVE_KEYS = (*MATCH_KEYS, "slot", "round")
REQUEST_COLUMNS = ("model", "system_text", "prompt", "request_seed")

# Neither prompt reveals the match length, which would encourage defection in the final rounds.
SYSTEM_PROMPT_TEMPLATE = (
    "Points: CC {payoff_reward}, DC {payoff_temptation}, CD {payoff_sucker}, "
    "DD {payoff_punishment}. Length unknown.\n\n{persona_text}"
)
OPENING_PROMPT_TEMPLATE = "round={round}; no history"
PROMPT_TEMPLATE = (
    "round={round}; recent={opponent_recent}; theirs={opponent_percent}%; mine={own_percent}%; "
    "last={prev_action}{prev_opponent_action}"
)

TEMPERATURE = 0.7
CALLS_PER_CHUNK = 100_000

# JSON Schema for the model's structured output.
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "action": {"type": "string", "enum": list(ACTIONS)},
        "reason": {"type": "string"},
    },
    "required": ["action", "reason"],
}


def percent(rate: Column) -> Column:
    """Convert a rate to an integer percentage, rounding half to even."""
    return F.rint(rate * 100).cast("int")


def _persona_moves(
    moves: DataFrame, manifests: DataFrame, registry: DataFrame, recent_moves: int
) -> DataFrame:
    """Return cleaned persona moves with their run settings and pre-move history features."""
    persona_entries = registry.where("persona_text IS NOT NULL")
    personas = persona_entries.selectExpr("strategy AS player", "persona_text")
    persona_names = [
        name for (name,) in collect_bounded(personas.select("player"), "The registry")
    ]

    def build_features(history: HistoryColumns) -> dict[str, Column]:
        features = pre_move_features(history, recent_moves)
        return features | {
            "own_percent": percent(features["own_coop_rate"]),
            "opponent_percent": percent(features["opponent_coop_rate"]),
            "opponent_defections": history.their_defections(),
            "prev_opponent_action": history.theirs(),
        }

    filtered_moves = filter_matches_by_player(
        moves, lambda player: is_one_of(player, persona_names)
    )
    enriched_moves = join_lookup(
        live_moves_with_past(filtered_moves, build_features), personas, ["player"]
    )
    settings = manifests.select("run_id", "seed", "ollama_model", *PAYOFF_COLUMNS)
    renames = {"player_slot": "slot", "player": "persona", "ollama_model": "model"}
    return join_runs(enriched_moves, settings, log=moves).withColumnsRenamed(renames)


def _prompt_columns() -> dict[str, Column]:
    prompt = F.when(
        F.col("n_prior") == 0, format_template(OPENING_PROMPT_TEMPLATE)
    ).otherwise(format_template(PROMPT_TEMPLATE))
    return {"system_text": format_template(SYSTEM_PROMPT_TEMPLATE), "prompt": prompt}


def render_prompts(
    moves: DataFrame,
    manifests: DataFrame,
    registry: DataFrame,
    recent_moves: int = RECENT_MOVES,
) -> DataFrame:
    """Render the model request for each cleaned move by a player with a persona in the registry.

    Besides the system and user prompts, each row has what `batch_decisions` needs: the run's
    `model`, a `request_seed` that is constant per side, and the opponent's previous action as a
    fallback.
    """
    rendered = _persona_moves(moves, manifests, registry, recent_moves).withColumns(
        _prompt_columns()
    )
    seed = F.expr(f"pmod(xxhash64(seed, match_id, slot), {2**31}) AS request_seed")
    return rendered.select(
        *MOVE_KEYS, "persona", *_prompt_columns(), "model", seed, "prev_opponent_action"
    )


def history_window_tradeoff(
    moves: DataFrame,
    manifests: DataFrame,
    registry: DataFrame,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Summarise prompt size and history truncation per run, persona and history window size.

    `n_cut` counts prompts with a truncated history. `n_hidden_defections` counts prompts whose
    recent moves show no defection although the opponent has defected. All window sizes are
    computed in a single pass over the moves.
    """
    require_positive(history_window=min(window_sizes))
    window_size = F.explode(F.lit(sorted(set(window_sizes)))).alias("history_window")
    exploded = _persona_moves(moves, manifests, registry, max(window_sizes)).select(
        "*", window_size
    )
    exploded = exploded.withColumn(
        "opponent_recent", F.right("opponent_recent", "history_window")
    )
    n_chars = (F.length("system_text") + F.length("prompt")).cast("bigint")
    hides_defection = ~F.col("opponent_recent").contains("D") & (
        F.col("opponent_defections") > 0
    )
    grouped = exploded.withColumns(_prompt_columns()).groupBy(
        "run_id", "persona", "history_window"
    )
    return grouped.agg(
        F.count("*").alias("n_prompts"),
        F.count_distinct("prompt").alias("n_distinct"),
        F.sum(n_chars).alias("total_chars"),
        F.max(n_chars).alias("max_chars"),
        F.count_if(F.col("n_prior") > F.col("history_window")).alias("n_cut"),
        F.count_if(hides_defection).alias("n_hidden_defections"),
    )


def batch_decisions(
    prompts: DataFrame,
    client_factory: Callable[[], ModelClient],
    calls_per_task: int = 1,
    folder: str | None = None,
    calls_per_chunk: int = CALLS_PER_CHUNK,
) -> DataFrame:
    """Run batch inference on the output of `render_prompts`, recording each call and its decision.

    Each task creates one client and keeps `calls_per_task` requests in flight. A call that raises
    or returns an invalid reply gets a fallback decision. Calls run eagerly and are checkpointed to
    `folder` in chunks of about `calls_per_chunk`. Checkpointed requests are skipped, so a restart
    with the same folder repeats only the unfinished chunk. `folder` defaults to a new scratch path.
    """
    require_positive(calls_per_task=calls_per_task, calls_per_chunk=calls_per_chunk)
    spark = prompts.sparkSession
    schema = _schema_with_replies(prompts)
    checkpoint = BatchTable(
        spark, f"{folder or new_scratch_path(spark, 'decisions')}/calls", schema
    )
    requests = materialize(prompts)
    existing_batches = checkpoint.batches()
    pending = (
        _join_on_request(requests, checkpoint.read(), "left_anti")
        if existing_batches
        else requests
    )
    for chunk in iter_chunks(pending, calls_per_chunk):
        checkpoint.write(
            checkpoint.next_batch(),
            send_requests(chunk, client_factory, calls_per_task),
        )
    calls = (
        _join_on_request(checkpoint.read(), requests, "left_semi")
        if existing_batches
        else checkpoint.read()
    )
    return with_decision(with_parsed_reply(calls)).select(
        *MOVE_KEYS,
        "model",
        "persona",
        "prompt",
        "response_raw",
        "fallback",
        "latency_ms",
        "action",
        "reasoning",
        "request_seed",
    )


def _join_on_request(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Semi join or anti join on the move keys and the request columns."""
    join_key = F.struct(*MOVE_KEYS, *REQUEST_COLUMNS).alias("request")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "request", how)
        .drop("request")
    )


def iter_chunks(prompts: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield chunks of about `chunk_size` rows, partitioned so each reads only its own files."""
    n_chunks = -(-prompts.count() // chunk_size)
    chunked = prompts.withColumn(
        "chunk", F.pmod(F.xxhash64(*MOVE_KEYS), F.lit(max(n_chunks, 1)))
    )
    if n_chunks > 1:
        chunked = materialize(chunked.hint("rebalance", "chunk"), partition="chunk")
    for chunk_id in range(n_chunks):
        yield chunked.where(F.col("chunk") == chunk_id).drop("chunk")


def _schema_with_replies(prompts: DataFrame) -> str:
    return (
        f"{prompts.schema.toNullable().toDDL()}, response_raw STRING, latency_ms DOUBLE"
    )


def send_requests(
    prompts: DataFrame,
    client_factory: Callable[[], ModelClient],
    calls_per_task: int = 1,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Call the model for each row, adding `response_raw` and `latency_ms`.

    Every evaluation repeats the calls, so materialize the result. Rows with an `attempt` number
    are sent as `TrackedRequest`. A rate limit is split evenly across tasks, with staggered starts.
    """
    # The session's shuffle partition count is sized for a full log, and would split a chunk into
    # many small files.
    n_tasks = prompts.sparkSession.sparkContext.defaultParallelism
    interval = 1 / requests_per_second if requests_per_second else 0.0
    fields = (
        [*REQUEST_COLUMNS, *MOVE_KEYS, "attempt"]
        if "attempt" in prompts.columns
        else list(REQUEST_COLUMNS)
    )

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_client = cache(client_factory)
        rate_limiter = RateLimiter(
            interval * n_tasks, delay=interval * (TaskContext.get().partitionId() + 1)
        )
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                requests = (
                    _build_request(**row) for row in batch.select(fields).to_pylist()
                )
                results = list(
                    map_fn(
                        lambda request: _call_model(get_client, rate_limiter, request),
                        requests,
                    )
                )
                replies = pa.array([reply for reply, _ in results], pa.string())
                latencies = pa.array([latency for _, latency in results], pa.float64())
                output_batch = batch.append_column("response_raw", replies)
                yield output_batch.append_column("latency_ms", latencies)

    # Model calls are expensive relative to their input size, so Spark must not coalesce these
    # small partitions.
    return prompts.repartition(n_tasks, *MOVE_KEYS).mapInArrow(
        run_inference, _schema_with_replies(prompts)
    )


def _build_request(
    model: str | None,
    system_text: str,
    prompt: str,
    request_seed: int,
    **tracking: str | int,
) -> ModelRequest:
    args = (model, system_text, prompt, REPLY_SCHEMA, TEMPERATURE, request_seed)
    return TrackedRequest(*args, **tracking) if tracking else ModelRequest(*args)


def _call_model(
    get_client: Callable[[], ModelClient],
    rate_limiter: RateLimiter,
    request: ModelRequest,
) -> tuple[str | None, float]:
    """Call the model and return the raw reply (None on any failure) and latency in milliseconds."""
    rate_limiter.wait()
    start_time = time.perf_counter()
    try:
        reply = get_client()(request).encode(errors="replace").decode()
    except Exception:
        reply = None
    return reply, round(1000 * (time.perf_counter() - start_time), 1)
