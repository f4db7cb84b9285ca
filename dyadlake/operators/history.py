"""Point-in-time history features for each move of a side.

Window functions run over `spans` rather than moves. Each span carries the running counts and last
few moves of the preceding spans, so a move's history is derived from its span without sorting moves.
Live logs interleave matches and would compress poorly into spans, so they are scanned row by row.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import SLOTS
from dyadlake.operators.cleaning import Step, map_matches, unpivot_player_slots
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.spans import MOVE_COLUMNS, map_spans, explode_spans
from dyadlake.schemas import SIDE_KEYS
from dyadlake.settings import require_positive

RECENT_MOVES = 10

# Number of prior moves bit-packed into one word. Longer lookbacks use multiple words.
MAX_LOOKBACK = 32

_MASK_COLUMNS = {"own": "defected", "their": "opponent_defected"}


class HistoryColumns:
    """Column expressions over both players' prior moves in one side.

    Offsets are measured in rows, so missing rounds are skipped. No expression leaks the current
    move or a later one. Looking back past the start of the side returns null.
    """

    def __init__(self) -> None:
        self.reach = 0

    @property
    def n_moves(self) -> Column:
        """Number of prior moves made by each player."""
        return F.col("_n_moves")

    def own(self, back: int = 1) -> Column:
        """Return the player's action `back` moves ago."""
        return F.expr(self._action("own", back))

    def theirs(self, back: int = 1) -> Column:
        """Return the opponent's action `back` moves ago."""
        return F.expr(self._action("their", back))

    def own_defections(self, last: int | None = None) -> Column:
        """Count the player's defections over all prior moves, or the `last` most recent."""
        return self._defections("own", last)

    def their_defections(self, last: int | None = None) -> Column:
        """Count the opponent's defections over all prior moves, or the `last` most recent."""
        return self._defections("their", last)

    def their_recent(self, length: int) -> Column:
        """Return up to `length` of the opponent's latest actions as a string, oldest first."""
        require_positive(length=length)
        widths = (
            min(MAX_LOOKBACK, length - offset)
            for offset in range(0, length, MAX_LOOKBACK)
        )
        words = (
            f"lpad(bin({w}), {n}, '0')"
            for w, n in zip(self._words("their", length), widths)
        )
        digits = f"reverse(left(concat({', '.join(words)}), int(least(_n_moves, {length:d}))))"
        return F.expr(f"replace(replace({digits}, '0', 'C'), '1', 'D')")

    def outcomes(self, length: int) -> Column:
        """Encode the last `length` rounds as an integer below 4^length; null if there were fewer.

        A set bit means D. The player's moves come first (newest first), then the opponent's.
        For one round, the value is the index into `OUTCOMES`. It must fit in a long.
        """
        if not 0 < length < MAX_LOOKBACK:
            raise ValueError(
                f"The outcomes of {length} rounds do not fit in one number."
            )
        (own_bits,), (their_bits,) = self._words("own", length), self._words(
            "their", length
        )
        return F.expr(
            f"IF(_n_moves < {length:d}, NULL, shiftleft({own_bits}, {length:d}) | {their_bits})"
        )

    def _action(self, role: str, back: int) -> str:
        require_positive(back=back)
        action = f"IF(({self._words(role, back)[-1]} & 1) = 1, 'D', 'C')"
        return f"IF(_n_moves < {back:d}, NULL, {action})"

    def _defections(self, role: str, last: int | None) -> Column:
        if last is None:
            return F.col(f"_{role}_defections")
        return F.expr(
            " + ".join(["0L", *(f"bit_count({w})" for w in self._words(role, last))])
        )

    def _words(self, role: str, count: int) -> list[str]:
        """Return SQL for the last `count` moves as bit-packed words, newest word first.

        A set bit means D, and the oldest move is the least significant bit.
        """
        if count < 0:
            raise ValueError(f"Cannot look back {count} moves.")
        self.reach = max(self.reach, count)
        return [
            f"shiftright(zeroifnull(_{role}_memory_{offset}), {max(offset + MAX_LOOKBACK - count, 0)})"
            for offset in range(0, count, MAX_LOOKBACK)
        ]


FeatureBuilder = Callable[[HistoryColumns], Mapping[str, Column]]


def lookahead_features() -> dict[str, Column]:
    """Return features that use future data: the side's total moves and own defections."""
    return {name: F.col(f"_{name}") for name in ("side_moves", "side_defections")}


def with_past(rounds: DataFrame, features: FeatureBuilder) -> DataFrame:
    """Convert raw rounds to cleaned moves with history `features`, omitting scores and reasons."""
    return map_moves(rounds, features, lambda moves, _: moves)


def map_moves(
    rounds: DataFrame, features: FeatureBuilder, transform: Step
) -> DataFrame:
    """Apply `transform(moves, sides)` to the output of `with_past`.

    The transform can filter the moves and scan the result without another shuffle.
    """
    history = HistoryColumns()
    columns = dict(features(history))

    def transform_spans(spans: DataFrame, sides: Sequences) -> DataFrame:
        moves = _explode_with_history(
            _with_span_history(spans, sides, min(history.reach, MAX_LOOKBACK))
        )
        sides = Sequences(SIDE_KEYS, ["round"], sides.split)
        return transform(
            _compute_history_columns(moves, sides, history, columns), sides
        )

    return map_spans(rounds, transform_spans)


def live_moves_with_past(moves: DataFrame, features: FeatureBuilder) -> DataFrame:
    """Compute the equivalent of `with_past` for an unscored log, using a single shuffle."""
    history = HistoryColumns()
    columns = dict(features(history))
    lags = range(1, min(history.reach, MAX_LOOKBACK) + 1)
    history_scan = Scan(
        sums={"n_so_far": F.lit(1)}
        | {
            f"defections_{bit}": F.expr(f"getbit(defected, {bit})")
            for bit in range(len(SLOTS))
        },
        lags={f"back_{lag}": ("defected", lag) for lag in lags},
    )
    history_exprs = ["n_so_far - 1 AS _n_moves"]
    for role, slot in (("own", "b"), ("their", "a")):
        bit = f"int(player_slot = '{slot}')"
        bits = (
            f"shiftleft(zeroifnull(back_{lag} >> {bit}) & 1L, {MAX_LOOKBACK - lag})"
            for lag in lags
        )
        history_exprs += [
            f"{' | '.join(['0L', *bits])} AS _{role}_memory_0",
            f"IF({bit} = 1, defections_1, defections_0) - getbit(defected, {bit}) "
            f"AS _{role}_defections",
        ]

    def transform_matches(clean_df: DataFrame, matches: Sequences) -> DataFrame:
        encoded = clean_df.selectExpr(
            "*", "int(action_a = 'D') + 2 * int(action_b = 'D') AS defected"
        )
        player_moves = unpivot_player_slots(
            matches.scan(encoded, history_scan)
        ).selectExpr("*", *history_exprs)
        return _compute_history_columns(
            player_moves,
            Sequences(SIDE_KEYS, ["round"], matches.split),
            history,
            columns,
        )

    return map_matches(moves, transform_matches)


def _compute_history_columns(
    moves: DataFrame,
    sides: Sequences,
    history: HistoryColumns,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Compute `columns` from each move's newest history word, lagging it to get older words."""
    word_lags = {
        f"_{role}_memory_{lag}": (f"_{role}_memory_0", lag)
        for role in _MASK_COLUMNS
        for lag in range(MAX_LOOKBACK, history.reach, MAX_LOOKBACK)
    }
    if word_lags:
        moves = sides.scan(moves, Scan(lags=word_lags))
    return moves.select(
        *MOVE_COLUMNS, *(column.alias(name) for name, column in columns.items())
    )


def _with_span_history(spans: DataFrame, sides: Sequences, lookback: int) -> DataFrame:
    """Add each span's prior counts, and bitmasks with `MAX_LOOKBACK` prior moves in the low bits.

    A span has at least one move, so `lookback` spans are enough to cover `lookback` moves.
    """
    history_scan = Scan(
        sums={"n_so_far": F.col("n_rounds")}
        | {f"{mask}_so_far": F.bit_count(mask) for mask in _MASK_COLUMNS.values()},
        totals={
            "_side_moves": F.col("n_rounds"),
            "_side_defections": F.bit_count("defected"),
        },
        lags={f"back_{lag}": ("moves", lag) for lag in range(lookback, 0, -1)},
    )
    history_exprs = ["n_so_far - n_rounds AS n_before"]
    for mask in _MASK_COLUMNS.values():
        history_exprs += [
            f"shiftleft({mask}, {MAX_LOOKBACK}) | {_last_moves_sql(history_scan.lags, mask)} AS {mask}_extended",
            f"{mask}_so_far - bit_count({mask}) AS {mask}_before",
        ]
    packed = spans.withColumn("moves", F.struct("n_rounds", *_MASK_COLUMNS.values()))
    return sides.scan(packed, history_scan).selectExpr(
        *spans.columns, *history_scan.totals, *history_exprs
    )


def _last_moves_sql(span_columns: Collection[str], mask: str) -> str:
    """Build SQL for the last `MAX_LOOKBACK` bits of `span_columns`, given oldest first.

    Each span shifts the bits of older spans to the right.
    """
    if not span_columns:
        return "0L"
    merge_sql = (
        f"shiftright(shiftleft(span.{mask}, {MAX_LOOKBACK}) | memory, span.n_rounds)"
    )
    return f"aggregate(array({', '.join(span_columns)}), 0L, (memory, span) -> coalesce({merge_sql}, 0L))"


def _explode_with_history(spans: DataFrame) -> DataFrame:
    """Explode spans into moves and add the columns that `HistoryColumns` reads."""
    history_exprs = ["n_before + offset AS _n_moves"]
    for role, mask in _MASK_COLUMNS.items():
        earlier_in_span = f"{mask} & (shiftleft(1L, offset) - 1)"
        history_exprs += [
            f"shiftright({mask}_extended, offset) & {2**MAX_LOOKBACK - 1} AS _{role}_memory_0",
            f"{mask}_before + bit_count({earlier_in_span}) AS _{role}_defections",
        ]
    return explode_spans(spans).selectExpr("*", *history_exprs)


def pre_move_features(
    history: HistoryColumns, recent_moves: int = RECENT_MOVES
) -> dict[str, Column]:
    """Return the summary of match history that is shown to a model player."""
    return {
        "n_prior": history.n_moves,
        "opponent_recent": history.their_recent(recent_moves),
        "own_coop_rate": F.try_divide(
            history.n_moves - history.own_defections(), history.n_moves
        ),
        "opponent_coop_rate": F.try_divide(
            history.n_moves - history.their_defections(), history.n_moves
        ),
        "prev_action": history.own(),
    }


def history_features(rounds: DataFrame, recent_moves: int = RECENT_MOVES) -> DataFrame:
    """Return each cleaned move with the features available to its player before the move."""
    features_df = with_past(
        rounds, lambda history: pre_move_features(history, recent_moves)
    )
    return features_df.drop("opponent", "opponent_action")
