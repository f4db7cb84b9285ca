"""Behavioural metrics: strategy traits, response rates, retaliation, lock-in and change points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.game import OUTCOMES, outcome_code, planned_rounds
from dyadlake.functions.measures import ratio_of_sums, fraction_where
from dyadlake.operators.history import (
    HistoryColumns,
    lookahead_features,
    map_moves,
    with_past,
)
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.skew import join_runs
from dyadlake.operators.spans import clean_actions
from dyadlake.schemas import MATCH_KEYS, SIDE_KEYS
from dyadlake.settings import require_positive


def _aggregate_by_side(moves: DataFrame, **measures: tuple[str, str]) -> DataFrame:
    """Aggregate moves to one row per side, taking player and opponent from its first round.

    Each measure is a ('sum' or 'max', SQL expression) pair. Moves are pre-aggregated by player
    and opponent because aggregating those string columns directly would make Spark sort the moves.
    """
    partial_aggs = moves.groupBy(*SIDE_KEYS, "player", "opponent").agg(
        F.min("round").alias("round"),
        *(
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in measures.items()
        ),
    )
    return partial_aggs.groupBy(*SIDE_KEYS).agg(
        F.expr("min_by(player, round) AS player"),
        F.expr("min_by(opponent, round) AS opponent"),
        *(F.expr(f"{func}({name}) AS {name}") for name, (func, _) in measures.items()),
    )


def _joint_action() -> Column:
    """Concatenate the player's and the opponent's actions, e.g. 'CD'."""
    return F.concat("action", "opponent_action")


def strategy_traits(rounds: DataFrame) -> DataFrame:
    """Compute each player's opening cooperation, niceness, retaliation and peace rates.

    A side is nice if it never defects before, or in the same round as, the opponent's first
    defection. A peace offer is the opponent cooperating immediately after defecting.
    """

    def context_flags(history: HistoryColumns) -> dict[str, Column]:
        return {
            "opening": history.n_moves == 0,
            "unprovoked": history.their_defections() == 0,
            "provoked": history.theirs() == "D",
            "offered_peace": (history.theirs() == "C") & (history.theirs(2) == "D"),
        }

    sides = _aggregate_by_side(
        with_past(rounds, context_flags),
        opened_kindly=("max", "opening AND action = 'C'"),
        struck_first=("max", "unprovoked AND action = 'D'"),
        n_provoked=("sum", "IF(provoked, 1, 0)"),
        n_retaliated=("sum", "IF(provoked AND action = 'D', 1, 0)"),
        n_offers=("sum", "IF(offered_peace, 1, 0)"),
        n_accepted=("sum", "IF(offered_peace AND action = 'C', 1, 0)"),
    )
    return sides.groupBy("player").agg(
        F.count("*").alias("n_sides"),
        fraction_where(F.col("opened_kindly")).alias("opening_coop_rate"),
        fraction_where(~F.col("struck_first")).alias("nice_rate"),
        ratio_of_sums("n_retaliated", "n_provoked").alias("retaliation_rate"),
        ratio_of_sums("n_accepted", "n_offers").alias("peace_rate"),
    )


def memory_one_profile(rounds: DataFrame) -> DataFrame:
    """Compute the move count and cooperation rate after each outcome, per run and player."""
    moves = with_past(rounds, lambda history: {"previous": history.outcomes(1)})
    contexts = {
        name.lower(): F.col("previous") == code for code, name in enumerate(OUTCOMES)
    }
    cooperated = F.col("action") == "C"
    return moves.groupBy("run_id", "player").agg(
        *(F.count_if(cond).alias(f"n_{name}") for name, cond in contexts.items()),
        *(
            fraction_where(cooperated, cond).alias(f"p_{name}")
            for name, cond in contexts.items()
        ),
    )


def echo_feuds(rounds: DataFrame, min_rounds: int = 4) -> DataFrame:
    """Find streaks of consecutive rounds in which the two slots alternate as the sole defector.

    Only rounds with a single defector and the rounds right after them are scanned. Each is compared
    with the previous and next rows to detect streak boundaries. Among the boundary rows, each end
    directly follows its start, so a lag pairs them.
    """
    require_positive(rounds_after_the_first=min_rounds - 1)
    adjacent_rows_scan = Scan(
        lags={
            "prev_round": ("round", 1),
            "prev_moves": ("moves", 1),
            "next_round": ("round", -1),
            "next_moves": ("moves", -1),
        }
    )
    streak_start_scan = Scan(
        lags={
            "start_round": ("round", 1),
            "player_a": ("player", 1),
            "player_b": ("opponent", 1),
            "first_moves": ("moves", 1),
        }
    )

    def features(history: HistoryColumns) -> dict[str, Column]:
        return {
            "moves": _joint_action(),
            "after_lone_defection": history.own() != history.theirs(),
        }

    def find_streak_ends(moves: DataFrame, sides: Sequences) -> DataFrame:
        is_candidate = (
            "player_slot = 'a' AND (action != opponent_action OR after_lone_defection)"
        )
        rows = sides.scan(moves.where(is_candidate), adjacent_rows_scan)
        flags = {
            "continues": F.expr(
                "prev_round + 1L <=> round AND prev_moves = reverse(moves)"
            ),
            "goes_on": F.expr(
                "next_round - 1L <=> round AND next_moves = reverse(moves)"
            ),
        }
        boundaries = rows.withColumns(flags).where(
            "moves IN ('CD', 'DC') AND continues != goes_on"
        )
        return sides.scan(boundaries, streak_start_scan).where("continues")

    streaks = map_moves(rounds, features, find_streak_ends).selectExpr(
        *MATCH_KEYS,
        "start_round",
        "round AS end_round",
        "bigint(round) - start_round + 1 AS n_rounds",
        "player_a",
        "player_b",
        "IF(first_moves = 'DC', 'a', 'b') AS first_defector",
        "IF(next_round - 1L = round, next_moves, NULL) AS next_moves",
    )
    return streaks.where(F.col("n_rounds") >= min_rounds)


def defection_lock_in(rounds: DataFrame, min_rounds: int = 10) -> DataFrame:
    """Find sides that cooperated earlier but end with at least `min_rounds` defections in a row."""
    require_positive(min_rounds=min_rounds)

    def features(history: HistoryColumns) -> dict[str, Column]:
        return {
            "n_before": history.n_moves,
            "n_offers_before": history.n_moves - history.their_defections(),
            "turns": (history.own() == "C") & (F.col("action") == "D"),
            "provoked": history.theirs() == "D",
        }

    # Rounds and running counts never decrease within a side, so max picks the last C-to-D switch.
    sides = _aggregate_by_side(
        with_past(rounds, features),
        lock_round=("max", "IF(turns, round, NULL)"),
        last_provoked_turn=("max", "IF(turns AND provoked, round, NULL)"),
        last_cooperation=("max", "IF(action = 'C', round, NULL)"),
        n_before=("max", "IF(turns, n_before, NULL)"),
        n_offers_before=("max", "IF(turns, n_offers_before, NULL)"),
        n_rounds=("sum", "1"),
        n_offers=("sum", "int(opponent_action = 'C')"),
    )
    final_streaks = sides.where("lock_round > last_cooperation").selectExpr(
        *SIDE_KEYS,
        "player",
        "opponent",
        "lock_round",
        "n_rounds - n_before AS n_locked",
        "lock_round <=> last_provoked_turn AS provoked",
        "n_offers - n_offers_before AS n_offers_refused",
    )
    return final_streaks.where(F.col("n_locked") >= min_rounds)


def betrayal_recovery(rounds: DataFrame) -> DataFrame:
    """Compute how often and how quickly mutual cooperation resumes after a breach, per player.

    A breach is a round in which the player cooperates and the opponent defects, immediately after
    mutual cooperation. It is repaired by the next mutual cooperation, unless the side ends first.
    """
    next_transition_scan = Scan(lags={"repaired_at": ("position", -1)})

    def features(history: HistoryColumns) -> dict[str, Column]:
        prev_is_cc = history.outcomes(1) == OUTCOMES.index("CC")
        return {
            "moves": _joint_action(),
            "position": history.n_moves,
            "was_at_peace": prev_is_cc,
        }

    def find_breaches(moves: DataFrame, sides: Sequences) -> DataFrame:
        transitions = moves.where(
            "(action = 'C' AND opponent_action = 'C') != was_at_peace"
        )
        return sides.scan(transitions, next_transition_scan).where("moves = 'CD'")

    by_player = map_moves(rounds, features, find_breaches).groupBy("player")
    return by_player.agg(
        F.count("*").alias("n_breaches"),
        F.count("repaired_at").alias("n_repaired"),
        fraction_where(F.col("repaired_at").isNotNull()).alias("repair_rate"),
        F.expr("avg(repaired_at - position) AS mean_rounds_to_repair"),
    )


def endgame_effect(rounds: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each player's cooperation rate in the last two deciles of the planned match length.

    Players are not told the planned length. A clear drop suggests a player anticipates it anyway.
    """
    lengths = manifests.select("run_id", "n_rounds", "llm_n_rounds")
    n_planned = planned_rounds("player", "opponent")
    deciles_left = F.floor(
        F.try_divide(n_planned - F.col("round"), F.floor(n_planned / 10))
    )
    with_lengths = join_runs(clean_actions(rounds), lengths, log=rounds)
    moves = with_lengths.where((n_planned >= 10) & deciles_left.isin(0, 1))
    cooperated = F.col("action") == "C"
    is_last_decile = deciles_left == 0
    player_stats = moves.groupBy("player").agg(
        F.count_if(~is_last_decile).alias("n_before"),
        F.count_if(is_last_decile).alias("n_final"),
        fraction_where(cooperated, ~is_last_decile).alias("coop_before"),
        fraction_where(cooperated, is_last_decile).alias("coop_final"),
    )
    return player_stats.withColumn(
        "coop_drop", F.col("coop_before") - F.col("coop_final")
    )


def drift_change_points(rounds: DataFrame, min_rounds: int = 20) -> DataFrame:
    """Find the change point in each side's cooperation rate using the CUSUM statistic.

    With c cooperative moves among the first k, and c_all among all n, the change point maximises
    abs(n * c - k * c_all). This can only peak where the player switches action. Sides that are
    shorter than `min_rounds` or never switch are excluded.
    """

    def cusum_features(history: HistoryColumns) -> dict[str, Column]:
        lookahead = lookahead_features()
        return {
            "k": history.n_moves,
            "c": history.n_moves - history.own_defections(),
            "n": lookahead["side_moves"],
            "c_all": lookahead["side_moves"] - lookahead["side_defections"],
            "repeats": history.own().eqNullSafe(F.col("action")),
        }

    candidates = with_past(rounds, cusum_features).where(
        f"n >= {min_rounds:d} AND c_all > 0 AND c_all < n AND NOT repeats"
    )
    best_split = F.expr(
        "max_by(struct(round, k, c, n, c_all), struct(abs(n * c - k * c_all), -k))"
    )
    first_player = F.min_by("player", "round").alias("player")
    sides = candidates.groupBy(*SIDE_KEYS).agg(first_player, best_split.alias("split"))
    return sides.selectExpr(
        *SIDE_KEYS,
        "player",
        "split.round AS change_round",
        "split.k AS n_before",
        "split.n - split.k AS n_after",
        "split.c / split.k AS coop_before",
        "(split.c_all - split.c) / (split.n - split.k) AS coop_after",
    )


def distinct_histories(rounds: DataFrame, length: int = 10) -> DataFrame:
    """Count the distinct `length`-round histories that precede each player's moves.

    Each history sets one bit of a per-player bitmap that is merged map-side. For ten rounds the
    bitmap takes 128 KB, so it is compact like a sketch but gives an exact count.
    """
    moves = with_past(rounds, lambda history: {"history": history.outcomes(length)})
    bitmap_word = F.expr("bit_or(shiftleft(1L, int(history & 63)))")
    return (
        moves.where("history IS NOT NULL")
        .groupBy("player", F.shiftright("history", 6))
        .agg(F.count("*").alias("n_moves"), bitmap_word.alias("seen"))
        .groupBy("player")
        .agg(
            F.sum("n_moves").alias("n_moves"),
            F.sum(F.bit_count("seen")).alias("n_histories"),
        )
    )


def frequent_move_patterns(
    rounds: DataFrame, length: int = 6, min_share: float = 0.02
) -> DataFrame:
    """Find each player's `length`-round patterns with a relative frequency of at least `min_share`.

    There are only 4^length patterns, so they are encoded as integers and counted exactly map-side.
    """
    depth = length - 1
    encoded = with_past(
        rounds,
        lambda history: {"earlier": history.outcomes(depth), "latest": outcome_code()},
    )
    counts = (
        encoded.where("earlier IS NOT NULL")
        .groupBy("player", "earlier", "latest")
        .agg(F.count("*").alias("n_estimated"))
        .withColumn("n_total", F.sum("n_estimated").over(Window.partitionBy("player")))
    )
    codes = [
        f"2 * getbit(earlier, {depth + i}) + getbit(earlier, {i})" for i in range(depth)
    ]
    outcomes = (F.lit(list(OUTCOMES))[F.expr(code)] for code in (*codes, "latest"))
    return counts.where(F.col("n_estimated") / F.col("n_total") >= min_share).select(
        "player", F.concat_ws(" ", *outcomes).alias("pattern"), "n_estimated", "n_total"
    )
