"""Live tables over the stream of unscored moves.

Each match is pre-aggregated in blocks of rounds, and match and run metrics are rolled up from the
stored aggregates. A new move therefore only rescans its own block, regardless of match length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.game import SLOTS, is_played
from dyadlake.functions.measures import rank_by, sums
from dyadlake.functions.periods import MICROS_PER_MINUTE, period_start
from dyadlake.operators.cleaning import unpivot_player_slots
from dyadlake.operators.schedule import with_planned_rounds
from dyadlake.operators.scoring import with_payoffs, with_points
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.skew import repartition_by_row_count
from dyadlake.schemas import MATCH_KEYS, RUN_KEYS, SIDE_KEYS
from dyadlake.settings import require_positive
from dyadlake.streaming.live_table import LiveTable, Stage

ROUNDS_PER_BLOCK = 100
BLOCK_KEY = (*MATCH_KEYS, "block")

_MATCH_SCHEMA = "run_id STRING, match_id BIGINT"
_BLOCK_SCHEMA = f"{_MATCH_SCHEMA}, block BIGINT"


def round_block_index() -> Column:
    """Return a round's `block` index: 0 for rounds 1 to 100, and so on in both directions."""
    return F.expr(f"floor((round - 1L) / {ROUNDS_PER_BLOCK}) AS block")


def _select_valid_moves(moves: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the valid moves to journal, with the columns cleaning needs plus `extra_columns`."""
    columns = ("move_seq", *MATCH_KEYS, "round", "action_a", "action_b", *extra_columns)
    return moves.where(is_played()).select(*columns, round_block_index())


def _deduplicate_rounds(journal: DataFrame) -> DataFrame:
    """Keep one row per round. Duplicates are dropped map-side, so every block stays small."""
    return Sequences(BLOCK_KEY, ["round"], split=True).keep_first(journal, "move_seq")


def live_leaderboard(moves: DataFrame, manifests: DataFrame, folder: str) -> LiveTable:
    """Rank each run's players by raw points. Runs without a manifest are excluded."""
    sum_columns = ("n_moves", "points", "n_cooperated")

    def aggregate_by_block(journal: DataFrame) -> DataFrame:
        scored = with_points(
            with_payoffs(_deduplicate_rounds(journal), manifests, log=journal)
        )
        player_moves = unpivot_player_slots(scored)
        return player_moves.groupBy(*BLOCK_KEY, "player").agg(
            F.count("*").alias("n_moves"),
            F.sum("payoff").alias("points"),
            F.expr("count_if(action = 'C') AS n_cooperated"),
        )

    def compute_standings(blocks: DataFrame) -> DataFrame:
        players = (
            blocks.groupBy("run_id", "player")
            .agg(*sums(*sum_columns))
            .where("n_moves > 0")
        )
        rate = F.col("n_cooperated") / F.col("n_moves")
        return players.withColumns(
            {"coop_rate": rate, "rank": rank_by("points", "run_id")}
        )

    totals_ddl = "player STRING, n_moves BIGINT, points BIGINT, n_cooperated BIGINT"
    run_schema = f"run_id STRING, {totals_ddl}, coop_rate DOUBLE, rank BIGINT"
    return LiveTable(
        _select_valid_moves(moves, "player_a", "player_b"),
        folder,
        Stage(
            "block_points",
            BLOCK_KEY,
            f"{_BLOCK_SCHEMA}, {totals_ddl}",
            aggregate_by_block,
        ),
        Stage("standings", RUN_KEYS, run_schema, compute_standings, sums=sum_columns),
    )


def live_forgiveness(moves: DataFrame, folder: str) -> LiveTable:
    """Track responses to defection per run and player. A late round reclassifies the next one."""
    adjacent_rounds = Scan(
        lags={"answered": ("opponent_action", 1), "next_round": ("round", -1)}
    )
    responses = {"forgiveness_events": "C", "retaliation_events": "D"}
    sum_columns = ("n_moves", *responses)

    def aggregate_by_block(journal: DataFrame) -> DataFrame:
        """Count a block's responses; keep the player's `opening` and opponent's `closing` move."""
        sides = Sequences((*BLOCK_KEY, "player_slot"), ["round"])
        deduped = repartition_by_row_count(
            _deduplicate_rounds(journal), BLOCK_KEY, len(SLOTS) * journal.count()
        )
        player_moves = sides.scan(unpivot_player_slots(deduped), adjacent_rounds)
        response = F.when(F.col("answered") == "D", F.col("action"))
        return player_moves.groupBy(*sides.keys, "player").agg(
            F.count("*").alias("n_moves"),
            *(
                F.count_if(response == action).alias(name)
                for name, action in responses.items()
            ),
            F.expr("max(IF(answered IS NULL, action, NULL)) AS opening"),
            F.expr("max(IF(next_round IS NULL, opponent_action, NULL)) AS closing"),
        )

    def aggregate_by_match(blocks: DataFrame) -> DataFrame:
        side_window = Window.partitionBy(*SIDE_KEYS).orderBy("block")
        preceding = side_window.rangeBetween(Window.unboundedPreceding, -1)
        boundary_response = F.when(
            F.last("closing", ignorenulls=True).over(preceding) == "D", F.col("opening")
        )
        adjusted = {
            n: F.col(n) + boundary_response.eqNullSafe(a).cast("int")
            for n, a in responses.items()
        }
        return (
            blocks.withColumns(adjusted)
            .groupBy(*MATCH_KEYS, "player")
            .agg(*sums(*sum_columns))
        )

    def aggregate_by_run(matches: DataFrame) -> DataFrame:
        rate = F.expr(
            "try_divide(forgiveness_events, forgiveness_events + retaliation_events)"
        )
        players = (
            matches.groupBy("run_id", "player")
            .agg(*sums(*sum_columns))
            .where("n_moves > 0")
        )
        return players.withColumn("forgiveness_rate", rate)

    totals_ddl = "player STRING, n_moves BIGINT, forgiveness_events BIGINT, retaliation_events BIGINT"
    block_schema = f"{_BLOCK_SCHEMA}, player_slot STRING, {totals_ddl}, opening STRING, closing STRING"
    run_schema = f"run_id STRING, {totals_ddl}, forgiveness_rate DOUBLE"
    return LiveTable(
        _select_valid_moves(moves, "player_a", "player_b"),
        folder,
        Stage("block_responses", BLOCK_KEY, block_schema, aggregate_by_block),
        Stage(
            "match_responses",
            MATCH_KEYS,
            f"{_MATCH_SCHEMA}, {totals_ddl}",
            aggregate_by_match,
        ),
        Stage("forgiveness", RUN_KEYS, run_schema, aggregate_by_run, sums=sum_columns),
    )


def live_match_progress(
    moves: DataFrame, manifests: DataFrame, folder: str
) -> LiveTable:
    """Track each match's last contiguous round and whether all planned rounds have arrived."""
    block_offset = f"block * {ROUNDS_PER_BLOCK}"

    def aggregate_by_block(journal: DataFrame) -> DataFrame:
        is_contiguous = (
            f"(number, index) -> number >= 1 AND number = {block_offset} + index + 1"
        )
        blocks = _deduplicate_rounds(journal).groupBy(*BLOCK_KEY)
        return blocks.agg(
            F.expr("count_if(round >= 1) AS n_received"),
            F.expr(
                f"size(filter(sort_array(collect_list(round)), {is_contiguous})) AS n_unbroken"
            ),
            F.max("played_at").alias("last_played_at"),
        )

    def aggregate_by_match(blocks: DataFrame) -> DataFrame:
        running_total = F.sum("n_received").over(
            Window.partitionBy(*MATCH_KEYS).orderBy("block")
        )
        no_gap_before = running_total - F.col("n_received") == F.expr(block_offset)
        progress = blocks.withColumn(
            "unbroken_to", F.when(no_gap_before, F.col("n_unbroken"))
        )
        matches = progress.groupBy(*MATCH_KEYS).agg(
            *sums("n_received", "unbroken_to"),
            F.max("last_played_at").alias("last_played_at"),
        )
        is_complete = F.expr("(unbroken_to >= planned_rounds) IS TRUE")
        return with_planned_rounds(matches, manifests).withColumn(
            "complete", is_complete
        )

    block_schema = f"{_BLOCK_SCHEMA}, n_received BIGINT, n_unbroken BIGINT, last_played_at TIMESTAMP"
    match_schema = f"""{_MATCH_SCHEMA}, planned_rounds BIGINT, n_received BIGINT, unbroken_to BIGINT,
        complete BOOLEAN, last_played_at TIMESTAMP"""
    return LiveTable(
        _select_valid_moves(moves, "played_at"),
        folder,
        Stage("block_progress", BLOCK_KEY, block_schema, aggregate_by_block),
        Stage("progress", MATCH_KEYS, match_schema, aggregate_by_match),
    )


def live_run_sessions(moves: DataFrame, folder: str, gap_minutes: int = 5) -> LiveTable:
    """Sessionize each run's moves, splitting on inactivity gaps longer than `gap_minutes`.

    Moves are pre-aggregated into time slices as long as the gap. A slice cannot span two sessions,
    so sessionization only has to process a run's few slices instead of its individual moves.
    """
    require_positive(gap_minutes=gap_minutes)

    def aggregate_by_slice(journal: DataFrame) -> DataFrame:
        slices = journal.distinct().groupBy(*MATCH_KEYS, "slice")
        return slices.agg(
            F.min("played_at").alias("first_at"),
            F.max("played_at").alias("last_at"),
            F.count("*").alias("n_rows"),
        )

    def sessionize(slices: DataFrame) -> DataFrame:
        run_window = Window.partitionBy("run_id").orderBy("slice")
        idle_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(run_window)
        )
        session_ids = (
            slices.groupBy("run_id", "slice")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("stalled", idle_micros > gap_minutes * MICROS_PER_MINUTE)
            .select(
                "run_id",
                "slice",
                F.count_if("stalled").over(run_window).alias("session"),
            )
        )
        sessions = slices.join(session_ids, ["run_id", "slice"]).groupBy(
            "run_id", "session"
        )
        return sessions.agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("match_id").alias("n_matches"),
        )

    slice_schema = """run_id STRING, match_id BIGINT, slice BIGINT, first_at TIMESTAMP,
        last_at TIMESTAMP, n_rows BIGINT"""
    session_schema = """run_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, n_rows BIGINT,
        n_matches BIGINT"""
    time_slice = period_start("played_at", gap_minutes).alias("slice")
    return LiveTable(
        moves.select("move_seq", *MATCH_KEYS, "played_at", time_slice),
        folder,
        Stage("activity", (*MATCH_KEYS, "slice"), slice_schema, aggregate_by_slice),
        Stage("sessions", RUN_KEYS, session_schema, sessionize),
    )
