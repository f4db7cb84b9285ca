"""Aggregate Silver rows by run and player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.operators.series import mark_series_starts, aggregate_series
from dyadlake.operators.sinks import Batches, Source

_PLAYER_KEYS = ("run_id", "player")
_FLAG_COLUMNS = ("cooperated", "forgave", "retaliated")
_SUBTOTALS_SCHEMA = """
    run_id STRING, player STRING, n_rows BIGINT, n_cooperated BIGINT, n_forgave BIGINT,
    n_retaliated BIGINT, n_rates BIGINT, sum_of_rates DOUBLE"""


def player_totals(silver: DataFrame | Source) -> DataFrame:
    """Compute the row count, flag counts and mean rolling cooperation rate per run and player.

    Rows from a `Source` are pre-aggregated by the tasks that read them.
    """
    if isinstance(silver, DataFrame):
        return silver.groupBy(*_PLAYER_KEYS).agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(flag).alias(f"n_{flag}") for flag in _FLAG_COLUMNS),
            F.avg("rolling_coop_rate").alias("mean_rolling_coop_rate"),
        )
    subtotals = silver(
        [*_PLAYER_KEYS, *_FLAG_COLUMNS, "rolling_coop_rate"],
        _player_subtotals,
        _SUBTOTALS_SCHEMA,
    )
    return subtotals.groupBy(*_PLAYER_KEYS).agg(
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in ("rows", *_FLAG_COLUMNS)),
        F.expr("try_divide(sum(sum_of_rates), sum(n_rates)) AS mean_rolling_coop_rate"),
    )


def _player_subtotals(batches: Batches) -> Batches:
    for batch in batches:
        aggregates = {
            "n_rows": ("count", batch["run_id"]),
            "n_rates": ("count", batch["rolling_coop_rate"]),
            "sum_of_rates": ("sum", batch["rolling_coop_rate"]),
            **{
                f"n_{flag}": ("sum", batch[flag].fill_null(False))
                for flag in _FLAG_COLUMNS
            },
        }
        yield aggregate_series(
            batch.select(_PLAYER_KEYS),
            mark_series_starts(batch, _PLAYER_KEYS),
            aggregates,
        )
