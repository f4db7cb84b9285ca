"""Backtest candidate strategies against logged histories with SQL table functions (UDTFs).

    SELECT rule, avg(int(proposal = action))
    FROM propose(TABLE(silver_rounds), 'gradual', 'soft_majority') GROUP BY rule

The UDTF declares its own partitioning (by side) and ordering (by round), so a query cannot get
them wrong. All requested rules are evaluated in a single pass.

Serializing a row to and from Python costs far more than evaluating a rule. For long logs, use
`propose_spans`, which evaluates the same moves but transfers them one span at a time. Spans that
were cleaned with `in_order` need no further shuffle; pass `in_order => true` to skip it.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from operator import attrgetter, itemgetter
from typing import NamedTuple, Protocol

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.udtf import (
    AnalyzeArgument,
    AnalyzeResult,
    OrderingColumn,
    PartitioningColumn,
    SelectedColumn,
)

from dyadlake.functions.game import ACTIONS
from dyadlake.operators.policies import HistoryView
from dyadlake.operators.round_masks import WORD_SIZE
from dyadlake.schemas import SIDE_KEYS

_INPUT_COLUMNS = (*SIDE_KEYS, "round", "player", "action", "opponent_action")
_PROPOSALS_SCHEMA = """
    rule STRING, run_id STRING, match_id BIGINT, player_slot STRING, round INT, player STRING,
    action STRING, proposal STRING"""
_PROPOSED_SPANS_SCHEMA = """
    run_id STRING, match_id BIGINT, player_slot STRING, first_round INT, player STRING,
    n_rounds INT, defected BIGINT, proposed MAP<STRING, BIGINT>, first_player STRING"""


class Strategy(Protocol):
    """A strategy for one side. It may be stateful and is called once per move, in round order."""

    def decide(
        self, own_history: Sequence[str], opponent_history: Sequence[str]
    ) -> str:
        """Return 'C' or 'D', given both players' logged actions from earlier rounds."""


Rules = Mapping[str, Callable[[], Strategy]]


class SoftMajority:
    """Defects while the opponent has defected more often than it has cooperated."""

    def __init__(self) -> None:
        self._lead = 0

    def decide(
        self, own_history: Sequence[str], opponent_history: Sequence[str]
    ) -> str:
        if opponent_history:
            self._lead += 1 if opponent_history[-1] == "D" else -1
        return "D" if self._lead > 0 else "C"


class Gradual:
    """Retaliates with one defection per opponent defection so far, then cooperates twice."""

    def __init__(self) -> None:
        self._their_defections, self._planned = 0, deque()

    def decide(
        self, own_history: Sequence[str], opponent_history: Sequence[str]
    ) -> str:
        if opponent_history and opponent_history[-1] == "D":
            self._their_defections += 1
            if not self._planned:
                self._planned.extend("D" * self._their_defections + "CC")
        return self._planned.popleft() if self._planned else "C"


CANDIDATE_RULES: Rules = {"soft_majority": SoftMajority, "gradual": Gradual}


class _Replay:
    """Replays one side's logged moves through new instances of the named rules (default: all)."""

    def __init__(self, rules: Rules, names: Sequence[str]) -> None:
        self.players = {name: rules[name]() for name in names or rules}
        self._own, self._theirs = bytearray(), bytearray()

    def step(self, action: str, opponent_action: str) -> list[str]:
        """Return the rules that would defect this round, then record the logged actions."""
        own_history = HistoryView(self._own)
        opponent_history = HistoryView(self._theirs)
        defecting = []
        for name, strategy in self.players.items():
            proposal = strategy.decide(own_history, opponent_history)
            if proposal not in ACTIONS:
                raise ValueError(
                    f"The rule {name} proposed {proposal!r} instead of C or D."
                )
            if proposal == "D":
                defecting.append(name)
        self._own.append(ord(action))
        self._theirs.append(ord(opponent_action))
        return defecting


class _Span(NamedTuple):
    run_id: str
    match_id: int
    player_slot: str
    first_round: int
    player: str
    n_rounds: int
    defected: int
    opponent_defected: int


class _SpanReplay(_Replay):
    """Replays one side's logged moves one span at a time."""

    def play(self, span: _Span) -> tuple:
        """Replay the side's next span and return its `propose_spans` output row."""
        if not self._own:
            self._first_player = span.player
        *passthrough, own_mask, opponent_mask = span
        proposed = dict.fromkeys(self.players, 0)
        for offset in range(span.n_rounds):
            for name in self.step(
                "CD"[own_mask >> offset & 1], "CD"[opponent_mask >> offset & 1]
            ):
                proposed[name] |= 1 << offset
        return *passthrough, own_mask, proposed, self._first_player


def register_rules(spark: SparkSession, rules: Rules = CANDIDATE_RULES) -> None:
    """Register the UDTFs `propose(TABLE(moves), <rule name>, ...)` and `propose_spans`.

    `rules` maps each name to a strategy factory; if a query names no rules, all are evaluated.
    `moves` must have one clean row per side and round, as in Silver. Each row is returned once per
    `rule`, with that rule's `proposal`. A side of any length streams through a single task, which
    keeps two bytes of history per move.

    `propose_spans` takes the output of `spans.clean_spans` instead. Each row is returned once, with
    `proposed` mapping each rule to a bitmask in which bit i is set for a D in the span's i-th
    round. `first_player` is the player name in the side's first round.
    """
    factories = dict(rules)
    get_span_fields = itemgetter(*_Span._fields)
    move_schema, span_schema = map(
        StructType.fromDDL, (_PROPOSALS_SCHEMA, _PROPOSED_SPANS_SCHEMA)
    )

    def analyze_by_side(
        schema: StructType,
        columns: Sequence[str],
        order_by: str,
        names: Sequence[AnalyzeArgument],
    ) -> AnalyzeResult:
        for name in names:
            if name.value not in factories:
                valid_names = ", ".join(sorted(factories))
                raise ValueError(
                    f"Unknown rule {name.value!r}. Valid names: {valid_names}"
                )
        return AnalyzeResult(
            schema,
            partitionBy=[PartitioningColumn(name) for name in SIDE_KEYS],
            orderBy=[OrderingColumn(order_by)],
            select=[SelectedColumn(name) for name in columns],
        )

    class Propose:
        def __init__(self) -> None:
            self._replay = None

        @staticmethod
        def analyze(moves: AnalyzeArgument, *names: AnalyzeArgument) -> AnalyzeResult:
            return analyze_by_side(move_schema, _INPUT_COLUMNS, "round", names)

        def eval(self, move: Row, *names: str) -> Iterator[tuple]:
            replay = self._replay = self._replay or _Replay(factories, names)
            *passthrough, action, opponent_action = move
            defecting = replay.step(action, opponent_action)
            for name in replay.players:
                yield name, *passthrough, action, "CD"[name in defecting]

    class ProposeSpans:
        """Buffers and sorts each bitmask word's few spans, which cleaning leaves in arrival order."""

        def __init__(self) -> None:
            self._match = self._word = None
            self._sides, self._spans = {}, []

        @staticmethod
        def analyze(
            spans: AnalyzeArgument,
            *names: AnalyzeArgument,
            in_order: AnalyzeArgument | None = None,
        ) -> AnalyzeResult:
            partitioned_result = analyze_by_side(
                span_schema, _Span._fields, "first_round", names
            )
            return (
                AnalyzeResult(span_schema)
                if in_order and in_order.value
                else partitioned_result
            )

        def eval(
            self, row: Row, *names: str, in_order: bool = False
        ) -> Iterator[tuple]:
            span = _Span(*get_span_fields(row))
            match_key = (span.run_id, span.match_id)
            word_index = (span.first_round - 1) // WORD_SIZE
            if (match_key, word_index) != (self._match, self._word):
                yield from self._play_word()
            if match_key != self._match:
                self._sides = defaultdict(lambda: _SpanReplay(factories, names))
            self._match, self._word = match_key, word_index
            self._spans.append(span)

        def terminate(self) -> Iterator[tuple]:
            yield from self._play_word()

        def _play_word(self) -> list[tuple]:
            spans, self._spans = sorted(self._spans, key=attrgetter("first_round")), []
            return [self._sides[span.player_slot].play(span) for span in spans]

    spark.udtf.register("propose", F.udtf(Propose, useArrow=False))
    spark.udtf.register("propose_spans", F.udtf(ProposeSpans, useArrow=False))
