"""Build Silver rows: cleaned rounds with outcome and reaction flags, lags, rates and buckets."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import round_bucket
from dyadlake.operators import sorted_matches
from dyadlake.operators.cleaning import MATCH_PARTITION_KEYS, PartitionPlan, map_sides
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.sinks import Sink
from dyadlake.schemas import ROUNDS, SILVER_ROUNDS, column_types, conform_to_schema
from dyadlake.settings import require_positive


@dataclass(frozen=True)
class Sizes:
    """Rolling window size (in rows) and bucket size (in rounds)."""

    rolling_window: int = 50
    bucket_size: int = 100

    def __post_init__(self) -> None:
        require_positive(**asdict(self))


DEFAULT_WINDOW_SIZES = Sizes()


def enrich_rounds(
    rounds: DataFrame,
    sizes: Sizes = DEFAULT_WINDOW_SIZES,
    placement: PartitionPlan | None = None,
    largest_match: int | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Transform raw rounds into Silver rows.

    If `placement` is given, rows are sorted within partitions and include the `task` column.
    If `sink` is given, each task passes its rows to it and the sink's report is returned instead.
    """
    history_scan = Scan(
        sums={"n_moves": F.lit(1), "defections_so_far": F.expr("int(action = 'D')")},
        lags={
            "prev_action": ("action", 1),
            "prev_opponent_action": ("opponent_action", 1),
            "defections_before_window": ("defections_so_far", sizes.rolling_window),
        },
    )
    partition_columns = ["task"] if placement else []
    derived_columns = {
        **_outcome_flags(),
        **_reaction_flags(),
        **_cooperation_rates(sizes.rolling_window),
        "round_bucket": round_bucket("round", sizes.bucket_size),
    }

    def enrich_sides(clean_df: DataFrame, sides: Sequences) -> DataFrame:
        df = sides.scan(clean_df, history_scan).withColumns(derived_columns)
        df = df.selectExpr(*partition_columns, *column_types(SILVER_ROUNDS))
        if placement:
            df = df.sortWithinPartitions(*MATCH_PARTITION_KEYS, "player_slot", "round")
        return sink(conform_to_schema(df, SILVER_ROUNDS)) if sink else df

    def enrich_single_pass(rounds_df: DataFrame) -> DataFrame:
        enrich = partial(sorted_matches.enrich, **asdict(sizes))
        return sink(conform_to_schema(rounds_df, ROUNDS).drop("row_seq"), enrich)

    return map_sides(
        rounds,
        enrich_sides,
        placement,
        largest_match,
        enrich_single_pass if sink else None,
    )


def _outcome_flags() -> dict[str, Column]:
    """Return the round's outcome flags. `betrayed` is independent of the player's own action."""
    return {
        "cooperated": F.expr("action = 'C'"),
        "betrayed": F.expr("opponent_action = 'D'"),
        "mutual_cooperation": F.expr("action = 'C' AND opponent_action = 'C'"),
        "mutual_defection": F.expr("action = 'D' AND opponent_action = 'D'"),
    }


def _reaction_flags() -> dict[str, Column]:
    """Flag the response to an opponent defection on the previous row; both false without one."""
    return {
        "forgave": F.expr("prev_opponent_action <=> 'D' AND action = 'C'"),
        "retaliated": F.expr("prev_opponent_action <=> 'D' AND action = 'D'"),
    }


def _cooperation_rates(rolling_window: int) -> dict[str, Column]:
    """Return the player's cumulative and rolling cooperation rates, including the current move.

    The rolling rate is a difference of running counts, so its cost does not grow with the window.
    """
    n_recent = f"least(n_moves, {rolling_window:d})"
    recent_defections = "(defections_so_far - zeroifnull(defections_before_window))"
    return {
        "coop_rate_so_far": F.expr("(n_moves - defections_so_far) / n_moves"),
        "rolling_coop_rate": F.expr(f"({n_recent} - {recent_defections}) / {n_recent}"),
    }
