"""Validation of raw model replies and comparison with the logged moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import FALLBACK_TAG, is_played
from dyadlake.functions.measures import fraction_where
from dyadlake.functions.strict_json import with_json_object
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.skew import route_by_size
from dyadlake.schemas import MATCH_KEYS

MAX_REASON_LENGTH = 500


def with_parsed_reply(replies: DataFrame) -> DataFrame:
    """Parse `response_raw` into `reply` and add `error`, which is null for a valid reply."""
    parsed = with_json_object(
        replies, "response_raw", {"action": "string", "reason": "string"}, "reply"
    )
    error = F.expr("""
        CASE WHEN response_raw IS NULL THEN 'no_reply'
             WHEN reply IS NULL THEN 'bad_json'
             WHEN (reply.action IN ('C', 'D')) IS NOT TRUE THEN 'bad_action' END""")
    return parsed.withColumn("error", error)


def with_decision(parsed_replies: DataFrame) -> DataFrame:
    """Add `fallback`, `action` and `reasoning`.

    On error, the action falls back to `prev_opponent_action`, or to cooperation if that is null.
    """
    has_error = F.col("error").isNotNull()
    fallback_action = F.coalesce("prev_opponent_action", F.lit("C"))
    reason = F.substring(F.coalesce("reply.reason", F.lit("")), 1, MAX_REASON_LENGTH)
    fallback_reason = F.concat_ws(" ", F.lit(FALLBACK_TAG), "error")
    return parsed_replies.withColumns(
        {
            "fallback": has_error,
            "action": F.when(has_error, fallback_action).otherwise(
                F.col("reply.action")
            ),
            "reasoning": F.when(has_error, fallback_reason).otherwise(reason),
        }
    )


def _with_latest_move(
    replies: DataFrame, moves: DataFrame, *, same_round: bool
) -> DataFrame:
    """Deduplicate replies and add `move`, the match's latest valid move from an earlier round.

    With `same_round`, the reply's own round is also eligible. This as-of join is one sorted pass
    over the union of both tables, so it does not slow down when many replies share a match.
    """
    move = F.struct("round", "player_a", "player_b", "action_a", "action_b").alias(
        "move"
    )
    valid_moves = moves.where(is_played()).select(
        *MATCH_KEYS, "round", "move_seq", move
    )
    events = valid_moves.withColumn("turn", F.lit(-1 if same_round else 1)).unionByName(
        replies.withColumn("turn", F.lit(0)), allowMissingColumns=True
    )

    def forward_fill_moves(df: DataFrame, split: bool) -> DataFrame:
        sequences = Sequences(MATCH_KEYS, ["round", "turn", "reply_seq"], split)
        deduplicated = sequences.keep_first(df, "move_seq")
        return sequences.scan(deduplicated, Scan(latest={"latest_move": F.col("move")}))

    joined = route_by_size(events, MATCH_KEYS, forward_fill_moves).where("turn = 0")
    return joined.select(*replies.columns, F.col("latest_move").alias("move"))


def parse_model_replies(replies: DataFrame, moves: DataFrame) -> DataFrame:
    """Parse each distinct reply into a decision, taking fallback actions from the move log."""
    prev_opponent_action = F.expr("IF(slot = 'a', move.action_b, move.action_a)")
    joined = _with_latest_move(replies, moves, same_round=False)
    decisions = with_decision(
        with_parsed_reply(
            joined.withColumn("prev_opponent_action", prev_opponent_action)
        )
    )
    return decisions.select(
        "reply_seq",
        *MATCH_KEYS,
        "slot",
        "round",
        "model",
        "error",
        "fallback",
        "action",
        "reasoning"
    )


def replay_agreement(replies: DataFrame, moves: DataFrame) -> DataFrame:
    """Compare each move's first valid reply with the logged action, per trial model and player."""
    joined = _with_latest_move(
        replies.where("slot IN ('a', 'b')"), moves, same_round=True
    )
    logged_columns = {
        "player": F.expr("IF(slot = 'a', move.player_a, move.player_b)"),
        "logged_c": F.expr("IF(slot = 'a', move.action_a, move.action_b) = 'C'"),
    }
    first_valid_replies = (
        with_parsed_reply(joined.where("move.round = round"))
        .where("error IS NULL")
        .withColumns(logged_columns)
        .groupBy("model", *MATCH_KEYS, "slot", "round", *logged_columns)
        .agg(F.expr("min_by(reply.action = 'C', reply_seq) AS replied_c"))
    )
    return first_valid_replies.groupBy("model", "player").agg(
        F.count("*").alias("n_compared"),
        F.expr("count_if(replied_c AND logged_c) AS n_both_c"),
        F.expr("count_if(NOT replied_c AND NOT logged_c) AS n_both_d"),
        F.expr("count_if(replied_c AND NOT logged_c) AS n_softer"),
        F.expr("count_if(NOT replied_c AND logged_c) AS n_harsher"),
        fraction_where(F.expr("replied_c = logged_c")).alias("agreement_rate"),
    )
