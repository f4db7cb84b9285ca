"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is serialised as `<|role|>`, a newline, its text, `</s>` and a newline. Escaping prevents
turn injection: a backslash is inserted after the first character of each control string, and
existing backslashes are doubled, so removing each escaping backslash restores the original text.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.llm.columns import let
from dyadlake.operators.positions import with_position
from dyadlake.operators.skew import route_by_size
from dyadlake.settings import require_positive

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# The template's delimiters, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape_control_strings(text: Column) -> Column:
    """Escape all control strings and backslashes in `text`."""
    patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape_control_strings`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _normalise_turns(turns: DataFrame) -> DataFrame:
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", *filled)


def _format_turns(turns: DataFrame, keys: list[str], trained_role: str) -> DataFrame:
    """Group normalised turns by `keys` and build each group's `formatted` text and `loss_spans`."""
    header = F.concat(
        F.lit(ROLE_OPEN), escape_control_strings(F.col("role")), F.lit(ROLE_CLOSE)
    ).alias("head")
    escaped = turns.select(
        *keys,
        "turn",
        "role",
        header,
        escape_control_strings(F.col("text")).alias("body"),
    )
    order = (F.col("turn").asc_nulls_last(), "role", unescape(F.col("body")))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.octet_length("body")
    end = F.sum(F.octet_length("head") + length + len(TURN_END)).over(window)
    start = end - len(TURN_END) - length
    turn_struct = F.struct(
        F.struct(start.alias("start"), length.alias("length")).alias("span"),
        (F.col("role") == trained_role).alias("trained"),
        F.concat("head", "body", F.lit(TURN_END)).alias("written"),
    )
    grouped = escaped.select(*keys, turn_struct.alias("placed")).groupBy(*keys)
    grouped = grouped.agg(F.sort_array(F.collect_list("placed")).alias("turns"))
    return grouped.select(
        *keys,
        F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_spans"),
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per `conv_id` with the `formatted` text and its `loss_spans`.

    Each span gives the `start` and `length`, in UTF-8 bytes, of the escaped text of one
    `trained_role` turn. Turns are ordered by `turn` (nulls last), with ties broken by role and
    text. Duplicate rows become duplicate turns, null roles and texts become empty strings, and rows
    with a null id form a single conversation. Other columns are dropped. This takes one shuffle,
    and each conversation must fit in a single row; `format_in_parts` has no such limit.
    """
    return _format_turns(_normalise_turns(turns), ["conv_id"], trained_role)


def format_in_parts(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = 10_000
) -> DataFrame:
    """Format conversations of any size into rows of at most `max_turns` turns.

    Uses the same format as `format_conversations`. Longer conversations go through a distributed
    sort and are split into multiple rows, with a zero-based `part` and `is_whole` set to false.
    Concatenating the parts in order gives the full formatted text, and span offsets are relative to
    each part. All other conversations still take one shuffle.
    """
    require_positive(max_turns=max_turns)

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        if split:
            # Wrap the id in a struct to make the join key null-safe.
            keyed = df.withColumn("owner", F.struct("conv_id"))
            order = [F.col("turn").asc_nulls_last(), "role", "text"]
            numbered = with_position(keyed, order, within=["owner"])
            chunked = numbered.withColumn(
                "part", F.expr(f"(position - 1) div {max_turns}")
            )
            result = _format_turns(chunked, ["conv_id", "part"], trained_role)
        else:
            result = _format_turns(df, ["conv_id"], trained_role).withColumn(
                "part", F.expr("0L")
            )
        is_whole = F.lit(not split).alias("is_whole")
        return result.select("conv_id", "part", is_whole, "formatted", "loss_spans")

    return route_by_size(_normalise_turns(turns), ["conv_id"], build_plan, max_turns)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        unescaped = F.transform(parts, unescape)
        return let(
            unescaped,
            lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text")),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract(data: Column, span: Column) -> Column:
        span_bytes = F.substring(data, span["start"].cast("int") + 1, span["length"])
        return unescape(span_bytes.cast("string"))

    encoded = formatted.cast("binary")
    return let(
        encoded, lambda data: F.transform(loss_spans, lambda span: extract(data, span))
    )
