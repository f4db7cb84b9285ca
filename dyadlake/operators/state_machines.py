"""Replay user-defined finite-state machines over logged sides of any length.

Each side is packed into blocks of rounds. For every block except the last, Spark computes the exit
state for each possible entry state. Composing these small mappings gives each block's actual entry
state, so all blocks can then be replayed in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.operators.skew import join_lookup
from dyadlake.operators.spans import clean_spans
from dyadlake.schemas import SIDE_KEYS
from dyadlake.settings import max_group_rows

# Encode each move in a block's `spans` as a single integer: 4 * round + outcome code.
_PACKED_MOVES_SQL = """flatten(transform(spans, span -> transform(
    sequence(0, span.n_rounds - 1),
    i -> 4L * (span.first_round + i)
         + 2 * getbit(span.defected, i) + getbit(span.opponent_defected, i))))"""


def get_state_machines(registry: DataFrame) -> DataFrame:
    """Return each machine's `rule`, per-state cooperation probabilities and transition table.

    The probabilities are in `chances`, and `transitions[4 * state + outcome]` is the next state.
    A null or out-of-range target leaves the state unchanged.
    """
    return registry.where("size(states) > 0").selectExpr(
        "strategy AS rule",
        "states.p_cooperate AS chances",
        """flatten(transform(states, (state, position) -> transform(
               array(state.next_cc, state.next_cd, state.next_dc, state.next_dd),
               target -> IF(target >= 0 AND target < size(states), target, position)
           ))) AS transitions""",
    )


def trace_states(
    rounds: DataFrame, machines: DataFrame, rule: str | None = None
) -> DataFrame:
    """Annotate each clean move with the preceding machine `state` and its `p_cooperate`.

    Each side uses the machine named by `rule`, defaulting to the player name in the side's first
    row. Sides with no matching machine are dropped.
    """
    side_window = Window.partitionBy(*SIDE_KEYS).orderBy("block")
    blocks = _group_into_blocks(clean_spans(rounds)).withColumns(
        {
            "player": F.first("player").over(side_window),
            "is_last": F.lead("block").over(side_window).isNull(),
        }
    )
    blocks_with_rule = blocks.withColumn(
        "rule", F.col("player") if rule is None else F.lit(rule)
    )

    exit_states = F.expr(
        """IF(is_last, NULL, transform(
        sequence(0, size(chances) - 1),
        entry -> aggregate(moves, entry, (at, move) -> transitions[4 * at + int(move & 3)])))"""
    )
    earlier_exits = F.collect_list("exits").over(
        side_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_state = F.expr("aggregate(earlier_exits, 0, (at, exits) -> exits[at])")
    states = F.arrow_udf(_states_before, "array<int>")(
        "transitions", "moves", entry_state
    )
    return (
        join_lookup(blocks_with_rule, machines, ["rule"])
        .withColumn("moves", F.expr(_PACKED_MOVES_SQL))
        .withColumn("exits", exit_states)
        .withColumn("earlier_exits", earlier_exits)
        .withColumn("states", states)
        .selectExpr(
            *SIDE_KEYS, "player", "rule", "chances", "inline(arrays_zip(moves, states))"
        )
        .selectExpr(
            *SIDE_KEYS,
            "int(shiftright(moves, 2)) AS round",
            "player",
            "rule",
            "IF((moves & 2) = 0, 'C', 'D') AS action",
            "states AS state",
            "chances[states] AS p_cooperate",
        )
    )


def _group_into_blocks(spans: DataFrame) -> DataFrame:
    """Collect the sorted `spans` and first `player` for each side and fixed-size round range."""
    block = F.expr(f"first_round div {max_group_rows(spans.sparkSession)} AS block")
    span = F.struct("first_round", "n_rounds", "defected", "opponent_defected")
    return spans.groupBy(*SIDE_KEYS, block).agg(
        F.min_by("player", "first_round").alias("player"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    )


def _states_before(transitions: pa.Array, moves: pa.Array, entry: pa.Array) -> pa.Array:
    """Return the machine state before each move in each block.

    Steps are vectorized across blocks. Sorting by descending length keeps active blocks in a prefix.
    """
    outcomes = moves.flatten().to_numpy() & 3
    targets = transitions.flatten().to_numpy()
    ends, table_ends = (
        np.cumsum(a.value_lengths().to_numpy()) for a in (moves, transitions)
    )
    starts = np.append(0, ends)
    table_starts = np.append(0, table_ends)
    longest_first = np.argsort(starts[:-1] - ends)
    lengths = (ends - starts[:-1])[longest_first]
    move_offsets = starts[longest_first]
    table_offsets = table_starts[longest_first]
    state = entry.to_numpy()[longest_first]
    states = np.empty(len(outcomes), np.int32)
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        move_idx = move_offsets[:n_active] + step
        states[move_idx] = state = state[:n_active]
        state = targets[table_offsets[:n_active] + 4 * state + outcomes[move_idx]]
    return pa.ListArray.from_arrays(starts.astype(np.int32), states)
