"""Skew handling for joins and grouped operations.

These helpers collect input statistics first, so calling one triggers a small Spark job. For large
tables, that job reads only the key columns and uses map-side aggregation. The statistics select
the execution plan and never affect the result.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from dyadlake.functions.literals import is_one_of
from dyadlake.schemas import MATCH_KEYS, RUN_KEYS
from dyadlake.settings import (
    MAX_BROADCAST_ROWS,
    max_broadcast_bytes,
    max_broadcast_rows,
    max_group_rows,
    max_listed_runs,
    max_task_rows,
)
from dyadlake.sources.scratch import materialize

MAX_HOT_KEYS = 10_000
# Limit the size of run ID IN lists, which are sent to every task as part of the plan.
MAX_NAMED_RUNS = 1000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> list[int]:
    """Return hashes of up to `MAX_HOT_KEYS` keys that exceed the row limit, largest first."""
    key_counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys = key_counts.where(
        F.col("count") > (max_rows or max_group_rows(rows.sparkSession))
    )
    return [
        row.key_hash for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def run_sizes(log: DataFrame) -> DataFrame:
    """Compute per-run planning statistics: `n_rows`, `n_matches` and `largest_match` (in rows)."""
    by_run = log.groupBy(*MATCH_KEYS).count().groupBy("run_id")
    agg_exprs = (
        "sum(count) AS n_rows",
        "count(*) AS n_matches",
        "max(count) AS largest_match",
    )
    return by_run.agg(*map(F.expr, agg_exprs))


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )


def route_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    build_plan: Callable[[DataFrame, bool], DataFrame],
    max_rows: int | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Apply `build_plan(rows, split)` to all groups, with `split=True` for oversized groups.

    With `split=False`, the plan may process each group in a single task, which is cheapest. With
    `split=True`, it must distribute each group across tasks. Only oversized groups incur that cost.
    Hot key detection is skipped if the `largest` group size is known to be within the limit.
    """
    max_rows = max_rows or max_group_rows(rows.sparkSession)
    hot_hashes = (
        []
        if largest is not None and largest <= max_rows
        else find_hot_keys(rows, keys, max_rows)
    )
    if not hot_hashes:
        return build_plan(rows, False)
    if len(hot_hashes) == MAX_HOT_KEYS:
        return build_plan(rows, True)
    is_hot = _key_hash_in(keys, hot_hashes)
    return build_plan(rows.where(~is_hot), False).unionByName(
        build_plan(rows.where(is_hot), True)
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the unpacked row count `n_rows`.

    Spark sizes tasks by shuffle bytes and never exceeds the session's partition count. Moves are
    highly compressible, so the per-task sort size would otherwise grow with the size of the log.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = -(-n_rows // (max_task_rows(spark) * n_cores))
    return (
        rows.repartition(n_waves * n_cores, *keys)
        if n_waves > 1
        else rows.repartition(*keys)
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as 8 bytes plus any variable-length or nested data."""
    n_bytes = F.lit(0)
    if isinstance(data_type, StringType | BinaryType):
        n_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        n_bytes += sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        n_bytes = F.aggregate(
            value, F.expr("0L"), lambda acc, x: acc + _estimate_bytes(x, element_type)
        )
    elif isinstance(data_type, MapType):
        n_bytes = _estimate_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        n_bytes += _estimate_bytes(F.map_values(value), ArrayType(data_type.valueType))
    return F.coalesce(n_bytes, F.lit(0)).cast("long") + 8


def _fits_broadcast(df: DataFrame) -> Column:
    """Build an aggregate expression that checks `df` against the broadcast row and byte limits."""
    spark = df.sparkSession
    n_bytes = F.coalesce(F.sum(_estimate_bytes(F.struct("*"), df.schema)), F.lit(0))
    return (F.count("*") <= max_broadcast_rows(spark)) & (
        n_bytes <= max_broadcast_bytes(spark)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a large table to a narrow lookup table with unique join keys.

    The lookup is broadcast if it fits the broadcast limits. Otherwise, only its hot key rows are
    broadcast; the remaining keys have few enough rows for a shuffle join.
    """
    if lookup.agg(_fits_broadcast(lookup)).first()[0]:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _skew_join(find_hot_keys(rows, keys), rows, lookup, keys, how)


def join_runs(
    rows: DataFrame, runs: DataFrame, how: str = "inner", log: DataFrame | None = None
) -> DataFrame:
    """Join to `runs`, which has one row per `run_id`, handling skew as in `join_lookup`.

    If `runs` is too large to broadcast, it is first expanded to one row per match. The join then
    partitions by match and shares its shuffle with the cleaning step. If `rows` is expensive to
    compute, pass its raw source as `log` to collect statistics from that instead.
    """
    stats = runs.agg(_fits_broadcast(runs), F.min("run_id"), F.max("run_id"))
    can_broadcast, min_id, max_id = stats.first()
    if how in ("inner", "left_semi"):
        # Unlike a join, a range filter is pushed down. IDs sort by time, so it skips most old files.
        rows = rows.where(F.col("run_id").between(min_id, max_id))
    if can_broadcast:
        return rows.join(F.broadcast(runs), "run_id", how)
    log, keys = rows if log is None else log, RUN_KEYS
    if "match_id" in rows.columns:
        runs = materialize(log.select(*MATCH_KEYS).distinct().join(runs, "run_id"))
        keys = MATCH_KEYS
    return _skew_join(find_hot_keys(log, keys), rows, runs, keys, how)


def _skew_join(
    hot_hashes: Sequence[int],
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Use a broadcast join for hot keys (up to `MAX_HOT_KEYS`) and a shuffle join for the rest."""
    if not hot_hashes:
        return rows.join(lookup, list(keys), how)
    is_hot = _key_hash_in(keys, hot_hashes)
    hot_joined = rows.where(is_hot).join(
        F.broadcast(lookup.where(is_hot)), list(keys), how
    )
    return rows.where(~is_hot).join(lookup, list(keys), how).unionByName(hot_joined)


def of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Semi-join `rows` to `runs`, which must have one row per `run_id`."""
    return join_runs(rows, runs.select("run_id"), "left_semi").select(*rows.columns)


def make_run_filter(runs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable `of_runs` filter, computing statistics once if `runs` can be broadcast."""
    ids = runs.select("run_id")
    can_broadcast, min_id, max_id = ids.agg(
        _fits_broadcast(ids), F.min("run_id"), F.max("run_id")
    ).first()

    def broadcast_semi_join(rows: DataFrame) -> DataFrame:
        in_range = rows.where(F.col("run_id").between(min_id, max_id))
        return in_range.join(F.broadcast(ids), "run_id", "left_semi").select(
            *rows.columns
        )

    return broadcast_semi_join if can_broadcast else partial(of_runs, runs=ids)


def filter_by_run_condition(
    rows: DataFrame, runs: DataFrame, condition: str
) -> DataFrame:
    """Keep rows whose run satisfies `condition`. `runs` must list each run in `rows` exactly once.

    Joins against the smaller of the included and excluded sets, so a backfill that excludes only a
    few runs needs no shuffle, regardless of its size. A join alone would scan every file, so the
    included ID range is also pushed down, or an IN list if there are few enough IDs.
    """
    is_included = F.expr(f"({condition}) IS TRUE")
    included_id = F.when(is_included, F.col("run_id"))
    n_included, n_excluded, min_id, max_id, all_ids_valid = runs.agg(
        F.count_if(is_included),
        F.count_if(~is_included),
        F.min(included_id),
        F.max(included_id),
        # Filtering by ID would drop rows whose ID is null or invalid UTF-8.
        F.expr("every(is_valid_utf8(run_id) IS TRUE)"),
    ).first()
    if n_excluded == 0:
        return rows
    if all_ids_valid and n_included <= min(
        MAX_NAMED_RUNS, max_listed_runs(rows.sparkSession)
    ):
        included_runs = runs.where(is_included).select("run_id").collect()
        return rows.where(is_one_of("run_id", (run.run_id for run in included_runs)))
    if n_included <= n_excluded:
        return of_runs(rows, runs.where(is_included))
    if all_ids_valid:
        rows = rows.where(F.col("run_id").between(min_id, max_id))
    return join_runs(
        rows, runs.where(~is_included).select("run_id"), "left_anti"
    ).select(*rows.columns)


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect a table whose size is independent of log volume; raise if it exceeds the limit."""
    limit = max_broadcast_rows(rows.sparkSession)
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(
            f"{description} has more than {limit} rows; raise {MAX_BROADCAST_ROWS}."
        )
    return collected
