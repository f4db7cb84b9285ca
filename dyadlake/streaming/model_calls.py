"""Live tables over the streams of model calls and trial replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import is_model_player
from dyadlake.functions.measures import null_if_non_finite, ratio_of_sums, sums
from dyadlake.functions.periods import MICROS_PER_MINUTE, period_start
from dyadlake.operators.cleaning import unpivot_player_slots
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.skew import route_by_size
from dyadlake.schemas import MATCH_KEYS
from dyadlake.settings import require_positive
from dyadlake.streaming.live_table import LiveTable, Stage
from dyadlake.streaming.moves import BLOCK_KEY, round_block_index

CALLS_PER_BLOCK = 100

_MOVE_KEY = (*MATCH_KEYS, "slot", "round")

# Event types, in tie-break order for equal timestamps in the reverse-chronological scan.
_DEADLINE, _REPLY, _PLAYED = range(3)


def live_fallback_monitor(
    calls: DataFrame, folder: str, window_minutes: int = 10, min_calls: int = 10
) -> LiveTable:
    """Aggregate calls per model and time window, flagging high fallback rates.

    `alert` is set when a window has at least `min_calls` calls and more than half fell back.
    Windows are keyed by `window_key`, their start in microseconds since the epoch.
    """
    require_positive(window_minutes=window_minutes)
    window_keys = ("window_key", "model")
    stream = calls.select(
        period_start("called_at", window_minutes).alias("window_key"),
        "model",
        F.expr(f"call_seq div {CALLS_PER_BLOCK} AS block"),
        "call_seq",
        "fallback",
        null_if_non_finite("latency_ms").alias("latency_ms"),
    )

    def aggregate_by_block(journal: DataFrame) -> DataFrame:
        blocks = journal.distinct().groupBy(*window_keys, "block")
        return blocks.agg(
            F.count("*").alias("n_calls"),
            F.count_if("fallback").alias("n_fallbacks"),
            F.count("latency_ms").alias("n_timed"),
            F.sum("latency_ms").alias("total_ms"),
        )

    def aggregate_by_window(blocks: DataFrame) -> DataFrame:
        window_stats = blocks.groupBy(*window_keys).agg(
            *sums("n_calls", "n_fallbacks"),
            ratio_of_sums("n_fallbacks", "n_calls").alias("fallback_rate"),
            ratio_of_sums("total_ms", "n_timed").alias("avg_latency_ms"),
        )
        alert = F.expr(f"n_calls >= {min_calls:d} AND 2 * n_fallbacks > n_calls")
        window_start = F.timestamp_micros("window_key")
        return window_stats.withColumns({"window_start": window_start, "alert": alert})

    window_schema = """window_key BIGINT, model STRING, window_start TIMESTAMP, n_calls BIGINT,
        n_fallbacks BIGINT, fallback_rate DOUBLE, avg_latency_ms DOUBLE, alert BOOLEAN"""
    block_schema = """window_key BIGINT, model STRING, block BIGINT, n_calls BIGINT,
        n_fallbacks BIGINT, n_timed BIGINT, total_ms DOUBLE"""
    return LiveTable(
        stream,
        folder,
        Stage("block_calls", (*window_keys, "block"), block_schema, aggregate_by_block),
        Stage("windows", window_keys, window_schema, aggregate_by_window),
    )


def live_reply_matching(
    moves: DataFrame, replies: DataFrame, folder: str, wait_minutes: int = 10
) -> LiveTable:
    """Match each model move to replies received within `wait_minutes`, keeping unmatched moves."""
    move_events = (
        unpivot_player_slots(moves)
        .where(is_model_player("player") & F.col("round").isNotNull())
        .withColumnRenamed("player_slot", "slot")
        .selectExpr(
            *_MOVE_KEY,
            "move_seq AS seq",
            "unix_micros(played_at) AS at",
            f"{_PLAYED} AS kind",
        )
    )
    reply_events = replies.selectExpr(
        *_MOVE_KEY,
        "reply_seq AS seq",
        "unix_micros(replied_at) AS at",
        f"{_REPLY} AS kind",
    )
    schema = """move_seq BIGINT, slot STRING, run_id STRING, match_id BIGINT, round INT,
        n_replies BIGINT, first_reply_seq BIGINT, first_replied_at TIMESTAMP, block BIGINT"""
    stage = Stage(
        "paired_moves",
        BLOCK_KEY,
        schema,
        lambda events: _join_moves_to_replies(events, wait_minutes),
    )
    return LiveTable(
        move_events.unionByName(reply_events).select("*", round_block_index()),
        folder,
        stage,
    )


def _join_moves_to_replies(events: DataFrame, wait_minutes: int) -> DataFrame:
    """Interval-join moves to replies in a single reverse-chronological scan.

    The cost stays linear however often a round is rewritten. A move's replies are those scanned
    between its deadline and the move itself, and the last one scanned is the earliest.
    """
    is_reply = F.col("kind") == _REPLY
    event_types = F.expr(
        f"IF(kind = {_PLAYED}, array({_DEADLINE}, {_PLAYED}), array(kind))"
    )
    reverse_sort_keys = {
        "at_reversed": F.expr(
            f"-(at + IF(kind = {_DEADLINE}, {wait_minutes * MICROS_PER_MINUTE:d}, 0))"
        ),
        "seq_reversed": F.bitwise_not("seq"),
    }
    exploded = events.withColumn("kind", F.explode(event_types)).withColumns(
        reverse_sort_keys
    )
    reply_scan = Scan(
        sums={"n_passed": is_reply.cast("int")},
        latest={"last_passed": F.when(is_reply, F.struct("seq", "at"))},
    )

    def scan_events(df: DataFrame, split: bool) -> DataFrame:
        timeline = Sequences(_MOVE_KEY, ["at_reversed", "kind", "seq_reversed"], split)
        return timeline.scan(timeline.keep_first(df, "at"), reply_scan)

    boundaries = route_by_size(exploded, _MOVE_KEY, scan_events).where(~is_reply)
    reply_stats = boundaries.groupBy(*_MOVE_KEY, "block", "seq").agg(
        F.expr("max(n_passed) - min(n_passed) AS n_replies"),
        F.max_by("last_passed.seq", "kind").alias("next_seq"),
        F.max_by("last_passed.at", "kind").alias("next_at"),
    )
    return reply_stats.selectExpr(
        "seq AS move_seq",
        *_MOVE_KEY,
        "block",
        "n_replies",
        "IF(n_replies > 0, next_seq, NULL) AS first_reply_seq",
        "IF(n_replies > 0, timestamp_micros(next_at), NULL) AS first_replied_at",
    )
