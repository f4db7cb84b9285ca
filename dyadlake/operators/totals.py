"""Totals by side, player, opponent and round bucket: the base aggregate for the Gold layer.

Aggregation reduces the row count by a factor of about the bucket size. Totals can be computed from
stored Silver data or directly from raw rounds without enrichment; both produce the same rows.
"""

from collections.abc import Collection

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import round_bucket
from dyadlake.operators.enrichment import DEFAULT_WINDOW_SIZES
from dyadlake.operators.sequences import Scan, Sequences
from dyadlake.operators.series import mark_series_starts, aggregate_series
from dyadlake.operators.sinks import Batches, Source
from dyadlake.operators.spans import map_spans
from dyadlake.schemas import SIDE_KEYS, SIDE_TOTALS

GRAIN = (*SIDE_KEYS, "player", "opponent", "round_bucket")

# Optional column groups. These cost extra to compute from raw rounds, so jobs request them as needed.
POINTS, SCORES, REACTIONS = EXTRAS = ("points", "scores", "reactions")

_SCORED_ROUND = "IF(cumulative_score IS NULL, NULL, round)"
_ROW_AGGREGATES = [
    "min(round) AS first_round",
    "count(*) AS n_rounds",
    "count_if(cooperated) AS n_cooperated",
    "count_if(mutual_cooperation) AS n_mutual_cooperation",
    "count_if(mutual_defection) AS n_mutual_defection",
    "sum(payoff) AS points",
    "max(cumulative_score) AS greatest_score",
    f"max({_SCORED_ROUND}) AS last_scored_round",
    f"max_by(cumulative_score, {_SCORED_ROUND}) AS last_score",
    "count_if(forgave) AS n_forgave",
    "count_if(retaliated) AS n_retaliated",
]

_COUNTED_FLAGS = (
    "cooperated",
    "mutual_cooperation",
    "mutual_defection",
    "forgave",
    "retaliated",
)
_SUBTOTAL_AGGREGATES = [
    "min(first_round) AS first_round",
    "sum(n_rounds) AS n_rounds",
    "sum(n_cooperated) AS n_cooperated",
    "sum(n_mutual_cooperation) AS n_mutual_cooperation",
    "sum(n_mutual_defection) AS n_mutual_defection",
    "sum(points) AS points",
    "max(greatest_score) AS greatest_score",
    "max(last_scored_round) AS last_scored_round",
    "max_by(last_score, last_scored_round) AS last_score",
    "sum(n_forgave) AS n_forgave",
    "sum(n_retaliated) AS n_retaliated",
]

# Cumulative scores within a span are either all null or all non-null.
_SCORED_END = "IF(cumulative_by_round[0] IS NULL, NULL, first_round + (n_rounds - 1))"
_SPAN_AGGREGATES = [
    "min(first_round) AS first_round",
    "sum(n_rounds) AS n_rounds",
    "sum(n_rounds - bit_count(defected)) AS n_cooperated",
    "sum(n_rounds - bit_count(defected | opponent_defected)) AS n_mutual_cooperation",
    "sum(bit_count(defected & opponent_defected)) AS n_mutual_defection",
]
_EXTRA_SOURCE_COLUMNS = {POINTS: "payoff", SCORES: "cumulative"}
_EXTRA_SPAN_AGGREGATES = {
    POINTS: [
        "sum(aggregate(payoff_by_round, 0L, (sum, payoff) -> sum + payoff)) AS points"
    ],
    SCORES: [
        "max(array_max(cumulative_by_round)) AS greatest_score",
        f"max({_SCORED_END}) AS last_scored_round",
        f"max_by(cumulative_by_round[n_rounds - 1], {_SCORED_END}) AS last_score",
    ],
    REACTIONS: [
        "sum(bit_count(provoked & ~defected)) AS n_forgave",
        "sum(bit_count(provoked & defected)) AS n_retaliated",
    ],
}


def silver_totals(silver: DataFrame | Source, *extra_aggs: Column) -> DataFrame:
    """Aggregate Silver rows into totals. `extra_aggs` is supported only for DataFrame input.

    A `Source` is partially aggregated in the tasks that read it.
    """
    if isinstance(silver, DataFrame):
        return silver.groupBy(*GRAIN).agg(*map(F.expr, _ROW_AGGREGATES), *extra_aggs)
    if extra_aggs:
        raise TypeError("Further aggregates need the Silver rows as a DataFrame.")
    columns = [*GRAIN, "round", "payoff", "cumulative_score", *_COUNTED_FLAGS]
    subtotals = silver(columns, _side_subtotals, SIDE_TOTALS)
    return subtotals.groupBy(*GRAIN).agg(*map(F.expr, _SUBTOTAL_AGGREGATES))


def _side_subtotals(batches: Batches) -> Batches:
    """Yield subtotals for each series of increasing rounds (a whole bucket in storage order)."""
    for batch in batches:
        round_num = batch["round"]
        score = batch["cumulative_score"]
        is_start = mark_series_starts(batch, GRAIN)
        is_start[1:] |= (
            pc.less_equal(round_num[1:], round_num[:-1]).fill_null(True).to_numpy(False)
        )
        measures = {
            "first_round": ("min", round_num),
            "n_rounds": ("count", batch["run_id"]),
            "points": ("sum", batch["payoff"]),
            "greatest_score": ("max", score),
            "last_scored_round": ("max", pc.if_else(score.is_valid(), round_num, None)),
            "last_score": ("last", score),
            **{
                f"n_{flag}": ("sum", batch[flag].fill_null(False))
                for flag in _COUNTED_FLAGS
            },
        }
        yield aggregate_series(batch.select(GRAIN), is_start, measures)


def raw_totals(rounds: DataFrame, extras: Collection[str] = EXTRAS) -> DataFrame:
    """Aggregate raw rounds into move counts and `extras`, using the default bucket size."""

    def transform(spans: DataFrame, sides: Sequences) -> DataFrame:
        return _with_provocations(spans, sides) if REACTIONS in extras else spans

    spans = map_spans(
        rounds,
        transform,
        [
            _EXTRA_SOURCE_COLUMNS[extra]
            for extra in extras
            if extra in _EXTRA_SOURCE_COLUMNS
        ],
    )
    # The default bucket size is a multiple of the word size, so no span crosses a bucket boundary.
    bucket = round_bucket("first_round", DEFAULT_WINDOW_SIZES.bucket_size)
    measures = _SPAN_AGGREGATES + [
        measure for extra in extras for measure in _EXTRA_SPAN_AGGREGATES[extra]
    ]
    return (
        spans.withColumn("round_bucket", bucket)
        .groupBy(*GRAIN)
        .agg(*map(F.expr, measures))
    )


def _with_provocations(spans: DataFrame, sides: Sequences) -> DataFrame:
    """Add a `provoked` bitmask marking rounds that immediately follow an opponent defection."""
    flagged = spans.selectExpr(
        "*", "shiftright(opponent_defected, n_rounds - 1) AS ends_provoked"
    )
    lagged = sides.scan(flagged, Scan(lags={"starts_provoked": ("ends_provoked", 1)}))
    provoked = "shiftleft(opponent_defected, 1) | zeroifnull(starts_provoked)"
    return lagged.selectExpr(
        "*", f"({provoked}) & (shiftleft(1L, n_rounds) - 1) AS provoked"
    )
