"""Validate and deduplicate raw rounds and moves into one row per player and round.

A side is one slot of one match. `map_sides` lets deduplication and downstream windows share one
shuffle. Jobs that do not need the reasoning text can get the same rounds more cheaply from `spans`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from dyadlake.functions.game import SLOTS, is_played
from dyadlake.operators.sequences import Sequences
from dyadlake.operators.skew import join_lookup, route_by_size
from dyadlake.schemas import CLEAN_ROUNDS, MATCH_KEYS, column_types
from dyadlake.sources.scratch import materialize

Step = Callable[[DataFrame, Sequences], DataFrame]

# Leading sort keys, before slot and round, for rows partitioned by a `PartitionPlan`.
MATCH_PARTITION_KEYS = ("run_id", "task", "match_id")


class PartitionPlan(NamedTuple):
    """Assignment of matches to partitions so that a single shuffle also yields storage order.

    `task` is the partition id, constant within a match and less than `n_tasks`. `largest_match` is
    the maximum raw row count of any match.
    """

    task: Column
    n_tasks: int
    largest_match: int


def unpivot_player_slots(rounds: DataFrame, theirs: str = "action") -> DataFrame:
    """Unpivot each round into one row per slot, turning each `x_a`, `x_b` column pair into `x`.

    `opponent` and `opponent_<theirs>` come from the other slot; unpaired columns are kept.
    """
    paired_cols = [
        name.removesuffix("_a") for name in rounds.columns if name.endswith("_a")
    ]
    shared_cols = [name for name in rounds.columns if not name.endswith(("_a", "_b"))]
    unpivoted = rounds.selectExpr(
        "*", "explode(array('a', 'b')) AS player_slot"
    ).selectExpr(
        *shared_cols,
        "player_slot",
        *(
            f"IF(player_slot = 'a', {name}_a, {name}_b) AS {name}"
            for name in paired_cols
        ),
        "IF(player_slot = 'a', player_b, player_a) AS opponent",
        f"IF(player_slot = 'a', {theirs}_b, {theirs}_a) AS opponent_{theirs}",
    )
    return unpivoted.withColumnRenamed("cumulative", "cumulative_score")


def clean_rounds(rounds: DataFrame) -> DataFrame:
    """Deduplicate to one row per side and round, keeping the first valid row to arrive.

    A row is valid if it has a round number, both actions are exactly C or D, and the slot's own
    payoff is not null. An invalid action therefore drops both slots, and a null payoff only one.
    """
    return map_sides(
        rounds, lambda cleaned, _: cleaned.select(*column_types(CLEAN_ROUNDS))
    )


def map_sides(
    rounds: DataFrame,
    step: Step,
    partition_plan: PartitionPlan | None = None,
    max_match_rows: int | None = None,
    fused_step: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean `rounds` and apply `step(clean_rows, sides)`, which may run window scans per side.

    Passing `partition_plan` or `max_match_rows` avoids an extra pass to compute match sizes. With a
    `partition_plan`, the optional `fused_step` replaces both cleaning and `step` for matches that
    need no splitting. It receives their played rows, sorted by match, round and arrival order.
    """
    match_keys = MATCH_PARTITION_KEYS if partition_plan else MATCH_KEYS

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        sides = Sequences((*match_keys, "player_slot"), ["round"], split)
        played = df.where(is_played())
        if partition_plan:
            played = played.withColumn("task", partition_plan.task)
        if split:
            scored = unpivot_player_slots(played).where("payoff IS NOT NULL")
            return step(sides.keep_first(scored, "row_seq").drop("row_seq"), sides)
        if partition_plan:
            played = played.repartitionById(partition_plan.n_tasks, "task")
            if fused_step:
                return fused_step(
                    played.sortWithinPartitions(*match_keys, "round", "row_seq")
                )
        return step(_deduplicate_and_unpivot(played, match_keys), sides)

    size_hint = partition_plan.largest_match if partition_plan else max_match_rows
    return route_by_size(rounds, MATCH_KEYS, build_plan, largest=size_hint)


def _deduplicate_and_unpivot(played: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Keep each slot's first valid row, flagged before the unpivot to halve shuffle and sort."""
    window_spec = f"""PARTITION BY {", ".join(match_keys)} ORDER BY round, row_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    is_first_exprs = (
        f"""payoff_{slot} IS NOT NULL AND round IS DISTINCT FROM
            max(IF(payoff_{slot} IS NULL, NULL, round)) OVER ({window_spec}) AS is_first_{slot}"""
        for slot in SLOTS
    )
    unpivoted = unpivot_player_slots(played.selectExpr("*", *is_first_exprs))
    return unpivoted.where("is_first").drop("is_first", "row_seq")


def clean_moves(moves: DataFrame) -> DataFrame:
    """Deduplicate an unscored log to the first row with two valid actions per match and round."""
    return map_matches(moves, lambda cleaned, _: cleaned)


def map_matches(moves: DataFrame, step: Step) -> DataFrame:
    """Clean an unscored log and apply `step(clean_rows, matches)`, which may scan each match."""

    def build_plan(df: DataFrame, split: bool) -> DataFrame:
        matches = Sequences(MATCH_KEYS, ["round"], split)
        return step(matches.keep_first(df.where(is_played()), "move_seq"), matches)

    return route_by_size(moves, MATCH_KEYS, build_plan)


def filter_matches_by_player(
    rounds: DataFrame, predicate: Callable[[str], Column]
) -> DataFrame:
    """Return all rows of matches in which either player satisfies `predicate` in at least one row.

    `predicate` takes the name of a player column. Matches are independent, so a job that needs only
    a few players can filter out the other matches before its shuffle.
    """
    player_rounds = rounds.where(predicate("player_a") | predicate("player_b"))
    return join_lookup(
        rounds,
        materialize(player_rounds.select(*MATCH_KEYS).distinct()),
        MATCH_KEYS,
        "left_semi",
    )
