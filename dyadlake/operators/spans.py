"""Deduplicate each side into spans of consecutive rounds, pre-aggregating before the shuffle.

Deduplication normally requires shuffling and sorting every round. However, engines log rounds
sequentially, so a row's delay, `row_seq - round`, is constant over long segments. Apart from exact
duplicates, a segment contains each round at most once, so it can be aggregated map-side into
`round_masks`. If two segments contain the same round, the one with the lower delay arrived first.

    row_seq  11 12 13 14 15      segment  delay  rounds  kept
    round     1  2  3  2  4      first       10   1 2 3  1 2 3
                                 second      11   4      4
                                 third       12   2      none

Spans contain exactly the rounds from `cleaning.clean_rounds`, without `reasoning`, regardless of
arrival order. A log written in round order produces about one segment per ten rounds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import SLOTS, is_played
from dyadlake.operators.cleaning import Step, unpivot_player_slots
from dyadlake.operators.round_masks import WORD_SIZE, round_mask_agg, with_word_position
from dyadlake.operators.sequences import Sequences
from dyadlake.operators.skew import repartition_by_row_count, route_by_size
from dyadlake.schemas import MATCH_KEYS, SIDE_KEYS

MOVE_COLUMNS = (*SIDE_KEYS, "round", "player", "opponent", "action", "opponent_action")

# A segment can store a per-round value, such as the payoff. Its values then share all but the
# lowest 9 bits, which are bit-packed into 4 longs (lanes) and merged by bitwise OR, like the masks.
_LOW_BITS, _LANES = 9, 4
_LOW_MASK = (1 << _LOW_BITS) - 1
_LANE = f"place % {_LANES}"
_SHIFT = f"{_LOW_BITS} * (place div {_LANES})"


def map_spans(
    rounds: DataFrame, transform: Step, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Clean `rounds` and apply `transform(spans, sides)`, which may scan each side in order.

    Each span has the side keys, `player`, `opponent`, `word`, `first_round` and `n_rounds`. Bit i
    of `defected` and `opponent_defected` marks a defection in its i-th round. Including 'payoff' or
    'cumulative' in `value_cols` adds the array column `payoff_by_round` or `cumulative_by_round`.
    """
    match_sizes = rounds.groupBy(F.xxhash64(*MATCH_KEYS)).count()
    n_rows, max_match_rows = match_sizes.agg(F.sum("count"), F.max("count")).first()

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        segments = _pack_segments(df.where(is_played()), value_cols)
        if split:
            # A repeatedly logged round produces many segments with identical masks.
            duplicate_groups = Sequences(
                MATCH_KEYS, ["word", "scored_a", "scored_b"], split
            )
            segments = duplicate_groups.keep_first(segments, "delay")
        else:
            segments = repartition_by_row_count(segments, MATCH_KEYS, n_rows or 0)
        spans = _split_at_gaps(_with_first_arrival_masks(segments), value_cols)
        return transform(spans, Sequences(SIDE_KEYS, ["first_round"], split))

    return route_by_size(rounds, MATCH_KEYS, build_plan, largest=max_match_rows or 0)


def clean_spans(rounds: DataFrame, *, in_order: bool = False) -> DataFrame:
    """Return the spans from `map_spans`, for jobs that need no per-side window functions.

    With `in_order`, each partition holds complete sides, ordered by match and then by word.
    """
    return map_spans(rounds, _sort_by_word if in_order else lambda spans, _: spans)


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode spans to one row per round, adding `round`, its `offset` and both actions."""
    return spans.selectExpr(
        "*", "explode(sequence(0, n_rounds - 1)) AS offset"
    ).selectExpr(
        "*",
        "first_round + offset AS round",
        "IF(getbit(defected, offset) = 1, 'D', 'C') AS action",
        "IF(getbit(opponent_defected, offset) = 1, 'D', 'C') AS opponent_action",
    )


def clean_actions(rounds: DataFrame) -> DataFrame:
    """Return `cleaning.clean_rounds` rows without scores or reasoning, shuffling far less data."""
    return explode_spans(clean_spans(rounds)).selectExpr(*MOVE_COLUMNS)


def side_round_masks(rounds: DataFrame) -> DataFrame:
    """Aggregate clean rounds into `present` and `defected` bitmasks per side and word."""
    bit_offset = f"int(first_round - 1L - word * {WORD_SIZE})"
    by_word = clean_spans(rounds).groupBy(*SIDE_KEYS, "word")
    return by_word.agg(
        F.expr(
            f"bit_or(shiftleft(shiftleft(1L, n_rounds) - 1, {bit_offset})) AS present"
        ),
        F.expr(f"bit_or(shiftleft(defected, {bit_offset})) AS defected"),
    )


def _sort_by_word(spans: DataFrame, sides: Sequences) -> DataFrame:
    """Repartition and sort split matches; `_with_first_arrival_masks` already sorted the rest."""
    if not sides.split:
        return spans
    return spans.repartition(*sides.keys).sortWithinPartitions(
        *sides.keys, *sides.order
    )


def _pack_segments(played_rounds: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Bit-pack rounds into segments, grouping by match, players, word, delay and value high bits."""
    keys = [*MATCH_KEYS, "player_a", "player_b", "word", "row_seq - round AS delay"]
    lane_exprs, agg_exprs = [f"{_LANE} AS lane"], []
    for slot in SLOTS:
        agg_exprs += [
            round_mask_agg(f"payoff_{slot} IS NOT NULL").alias(f"scored_{slot}"),
            round_mask_agg(f"action_{slot} = 'D'").alias(f"defected_{slot}"),
        ]
        for name in value_cols:
            low_col = f"{name}_low_{slot}"
            keys.append(f"{name}_{slot} & ~{_LOW_MASK}L AS {name}_high_{slot}")
            lane_exprs.append(
                f"shiftleft({name}_{slot} & {_LOW_MASK}L, {_SHIFT}) AS {low_col}"
            )
            lanes = ", ".join(
                f"bit_or(IF(lane = {lane}, {low_col}, 0L))" for lane in range(_LANES)
            )
            agg_exprs.append(F.expr(f"array({lanes}) AS {low_col}"))
    return (
        with_word_position(played_rounds)
        .selectExpr("*", *lane_exprs)
        .groupBy(*map(F.expr, keys))
        .agg(*agg_exprs)
    )


def _with_first_arrival_masks(segments: DataFrame) -> DataFrame:
    """Add a `kept` bitmask per slot, marking scored rounds not scored in any earlier segment."""
    preceding_window = f"""PARTITION BY {", ".join(MATCH_KEYS)}, word ORDER BY delay
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    mask_exprs = (
        f"scored_{slot} & ~zeroifnull(bit_or(scored_{slot}) OVER ({preceding_window})) AS kept_{slot}"
        for slot in SLOTS
    )
    return segments.selectExpr("*", *mask_exprs)


def _split_at_gaps(segments: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Split segments into one span per slot and contiguous range of kept rounds."""
    spans = (
        unpivot_player_slots(segments, theirs="defected")
        .selectExpr("*", f"explode(sequence(0, {WORD_SIZE - 1})) AS start")
        .where("getbit(kept & ~shiftleft(kept, 1), start) = 1")
        # Adding a span's lowest bit propagates a carry that clears all of its bits.
        .selectExpr("*", "kept & ~(kept + shiftleft(1L, start)) AS span")
    )
    unpack_exprs = (f"""transform(sequence(start, start + bit_count(span) - 1), place ->
                {name}_high | (shiftright({name}_low[{_LANE}], {_SHIFT}) & {_LOW_MASK}L)
            ) AS {name}_by_round""" for name in value_cols)
    return spans.selectExpr(
        *SIDE_KEYS,
        "player",
        "opponent",
        "word",
        f"int(word * {WORD_SIZE} + start + 1) AS first_round",
        "bit_count(span) AS n_rounds",
        "shiftright(defected & span, start) AS defected",
        "shiftright(opponent_defected & span, start) AS opponent_defected",
        *unpack_exprs,
    )
