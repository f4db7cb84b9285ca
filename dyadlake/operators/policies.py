"""Audit logged moves against the rules that players claim to follow.

A rule returns the probability that a player cooperates, given both players' prior moves. A logged
move conforms if its probability is nonzero. Audits involve no simulation or random sampling.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.literals import is_one_of
from dyadlake.functions.measures import ratio_of_sums
from dyadlake.operators.cleaning import filter_matches_by_player
from dyadlake.operators.history import HistoryColumns, with_past
from dyadlake.operators.skew import collect_bounded
from dyadlake.operators.spans import clean_spans, explode_spans
from dyadlake.operators.state_machines import get_state_machines, trace_states
from dyadlake.schemas import SIDE_KEYS

Rule = Callable[[HistoryColumns], Column]
HistoryFunction = Callable[[Sequence[str], Sequence[str]], float]

# z-score for a two-sided 99.9% confidence interval.
WILSON_Z = 3.29


@dataclass(frozen=True)
class RuleProbabilities:
    """Probabilities that generous tit for tat forgives, Joss defects unprovoked and `random` plays C."""

    generosity: float = 0.1
    sneak_rate: float = 0.1
    p_cooperate: float = 0.5

    def __post_init__(self) -> None:
        for name, probability in asdict(self).items():
            if not 0 <= probability <= 1:
                raise ValueError(f"{name} must be from 0 to 1, got {probability}")


def _chance(condition: Column, if_true: float, otherwise: float) -> Column:
    return F.when(condition, float(if_true)).otherwise(float(otherwise))


def build_coded_rules(probabilities: RuleProbabilities) -> Mapping[str, Rule]:
    """Return the ten built-in rules, keyed by name."""
    return {
        "always_cooperate": lambda history: F.lit(1.0),
        "always_defect": lambda history: F.lit(0.0),
        "tit_for_tat": lambda history: _chance(history.theirs() == "D", 0, 1),
        "suspicious_tit_for_tat": lambda history: _chance(
            history.theirs() == "C", 1, 0
        ),
        "generous_tit_for_tat": lambda history: _chance(
            history.theirs() == "D", probabilities.generosity, 1
        ),
        "tit_for_two_tats": lambda history: _chance(
            history.their_defections(2) == 2, 0, 1
        ),
        "grim_trigger": lambda history: _chance(history.their_defections() > 0, 0, 1),
        "pavlov": lambda history: _chance(history.own() != history.theirs(), 0, 1),
        "joss": lambda history: _chance(
            history.theirs() == "D", 0, 1 - probabilities.sneak_rate
        ),
        "random": lambda history: F.lit(float(probabilities.p_cooperate)),
    }


CODED_RULES = build_coded_rules(RuleProbabilities())

_MOVE_COLUMNS = (*SIDE_KEYS, "round", "player", "action")


def conforms_to_policy() -> Column:
    """Check that `action` has nonzero probability; null if `p_cooperate` is null."""
    return F.expr("IF(action = 'C', p_cooperate > 0, p_cooperate < 1)").alias(
        "conforms"
    )


def policy_audit(
    rounds: DataFrame, rules: Mapping[str, Rule] = CODED_RULES
) -> DataFrame:
    """Audit each cleaned move against the rule matching its player's name; null if none matches."""

    def apply_player_rule(history: HistoryColumns) -> Column:
        player = F.col("player")
        return F.coalesce(
            *(F.when(player == name, rule(history)) for name, rule in rules.items())
        )

    return _probabilities_from_rule(apply_player_rule, rounds).select(
        *_MOVE_COLUMNS, "p_cooperate", conforms_to_policy()
    )


def policy_cross_audit(
    rounds: DataFrame, rules: Mapping[str, Rule] = CODED_RULES
) -> DataFrame:
    """Compute the violation count and mean squared error for every player and rule.

    Moves with the same probabilities under all rules are pre-aggregated before the unpivot.
    """
    probabilities = with_past(
        rounds, lambda history: {name: rule(history) for name, rule in rules.items()}
    )
    audited = (
        probabilities.groupBy("player", "action", *rules)
        .agg(F.count("*").alias("n_moves"))
        .unpivot(["player", "action", "n_moves"], list(rules), "rule", "p_cooperate")
        .select("*", conforms_to_policy())
        .withColumn(
            "squared_error", F.expr("n_moves * pow(p_cooperate - int(action = 'C'), 2)")
        )
    )
    return audited.groupBy("player", "rule").agg(
        F.sum("n_moves").alias("n_moves"),
        F.expr("sum(IF(NOT conforms, n_moves, 0)) AS n_violations"),
        ratio_of_sums("squared_error", "n_moves").alias("mean_squared_error"),
    )


def custom_policy_audit(rounds: DataFrame, registry: DataFrame) -> DataFrame:
    """Audit each side against the registered state machine matching its player's name, if any."""
    machines = get_state_machines(registry)
    names = [
        name for (name,) in collect_bounded(machines.select("rule"), "The registry")
    ]
    traced = trace_states(
        filter_matches_by_player(rounds, lambda player: is_one_of(player, names)),
        machines,
    )
    return traced.select(
        *SIDE_KEYS,
        "round",
        "rule",
        "action",
        "state",
        "p_cooperate",
        conforms_to_policy(),
    )


def rule_parameter_estimates(
    rounds: DataFrame, stated: RuleProbabilities = RuleProbabilities()
) -> DataFrame:
    """Estimate each stochastic rule's probability per run and compare it with the `stated` value.

    `low` and `high` bound the Wilson score interval; `plausible` is true if it contains `stated`.
    """

    def build_trial_features(history: HistoryColumns) -> dict[str, Column]:
        opponent_defected = history.theirs().eqNullSafe("D")
        trial_specs = {
            "generous_tit_for_tat": ("generosity", opponent_defected, "C"),
            "joss": ("sneak_rate", ~opponent_defected, "D"),
            "random": ("p_cooperate", F.lit(True), "C"),
        }
        trial_exprs = (
            F.when(
                (F.col("player") == player) & is_trial,
                F.struct(
                    F.lit(parameter).alias("parameter"),
                    F.lit(float(getattr(stated, parameter))).alias("stated"),
                    (F.col("action") == event_action).alias("is_event"),
                ),
            )
            for player, (parameter, is_trial, event_action) in trial_specs.items()
        )
        return {"trial": F.coalesce(*trial_exprs)}

    moves = with_past(rounds, build_trial_features).where("trial IS NOT NULL")
    counts = moves.groupBy("run_id", "player", "trial.parameter", "trial.stated").agg(
        F.count("*").alias("n_trials"), F.count_if("trial.is_event").alias("n_events")
    )
    n = F.col("n_trials")
    events = F.col("n_events")
    z2 = WILSON_Z**2
    centre = (events + z2 / 2) / (n + z2)
    margin = WILSON_Z * F.sqrt(events * (1 - events / n) + z2 / 4) / (n + z2)
    interval = {
        "estimate": events / n,
        "low": F.when(events == 0, 0.0).otherwise(centre - margin),
        "high": F.when(events == n, 1.0).otherwise(centre + margin),
    }
    return counts.withColumns(interval).selectExpr(
        "*", "stated BETWEEN low AND high AS plausible"
    )


class RuleRegistry:
    """Registry of built-in, state machine and user-defined rules, keyed by name."""

    def __init__(self, registry: DataFrame | None = None) -> None:
        self._chances: dict[str, Callable[[DataFrame], DataFrame]] = {}
        for name, rule in CODED_RULES.items():
            self.register(name, rule)
        if registry is not None:
            machines = get_state_machines(registry)
            for (name,) in collect_bounded(machines.select("rule"), "The registry"):
                self._chances[name] = partial(
                    trace_states, machines=machines, rule=name
                )

    @property
    def names(self) -> list[str]:
        """Sorted rule names accepted by `audit`."""
        return sorted(self._chances)

    def register(self, name: str, rule: Rule) -> None:
        """Register a column expression rule over `HistoryColumns`. Scales to sides of any length."""
        self._chances[name] = partial(_probabilities_from_rule, rule)

    def register_function(self, name: str, decide: HistoryFunction) -> None:
        """Register a Python rule: `decide(own_actions, their_actions) -> probability of C`.

        The function receives both full histories as read-only sequences. Each side, however long,
        streams through a single task that stores two bytes per move, whereas a rule over
        `HistoryColumns` can be parallelised across tasks.
        """
        self._chances[name] = partial(_probabilities_from_function, decide)

    def audit(self, rounds: DataFrame, name: str) -> DataFrame:
        """Audit every cleaned move against the named rule, regardless of player."""
        if name not in self._chances:
            raise ValueError(
                f"Unknown rule {name!r}. Valid names: {', '.join(self.names)}"
            )
        return self._chances[name](rounds).select(
            *_MOVE_COLUMNS, "p_cooperate", conforms_to_policy()
        )


def _probabilities_from_rule(rule: Rule, rounds: DataFrame) -> DataFrame:
    return with_past(
        rounds, lambda history: {"p_cooperate": rule(history).cast("double")}
    )


class HistoryView(Sequence[str]):
    """A read-only view of an append-only action log, limited to its length at creation."""

    def __init__(self, log: bytearray) -> None:
        self._log, self._length = log, len(log)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int | slice) -> str | list[str]:
        if index == -1 and self._length:
            return chr(self._log[self._length - 1])
        indices = range(self._length)[index]
        if isinstance(indices, int):
            return chr(self._log[indices])
        return [chr(self._log[i]) for i in indices]

    def __contains__(self, action: object) -> bool:
        return self.count(action) > 0

    def count(self, action: object) -> int:
        return (
            self._log.count(action.encode(), 0, self._length)
            if action in ("C", "D")
            else 0
        )


def _probabilities_from_function(
    decide: HistoryFunction, rounds: DataFrame
) -> DataFrame:
    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        own_actions = bytearray()
        their_actions = bytearray()
        for batch in batches:
            probabilities = []
            columns = (
                batch[name].to_pylist()
                for name in ("action", "opponent_action", *SIDE_KEYS)
            )
            for action, opponent_action, *side_key in zip(*columns):
                if side_key != current_key:
                    current_key = side_key
                    own_actions = bytearray()
                    their_actions = bytearray()
                probabilities.append(
                    float(decide(HistoryView(own_actions), HistoryView(their_actions)))
                )
                own_actions.append(ord(action))
                their_actions.append(ord(opponent_action))
            yield batch.append_column(
                "p_cooperate", pa.array(probabilities, pa.float64())
            )

    spans = (
        clean_spans(rounds)
        .repartition(*SIDE_KEYS)
        .sortWithinPartitions(*SIDE_KEYS, "first_round")
    )
    moves = explode_spans(spans).select(*_MOVE_COLUMNS, "opponent_action")
    return moves.mapInArrow(
        evaluate_batches, f"{moves.schema.toDDL()}, p_cooperate DOUBLE"
    )
