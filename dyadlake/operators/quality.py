"""Declarative data quality checks that can be applied to any table and column."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.literals import string_array
from dyadlake.operators.skew import join_lookup

NOT_NULL = "not_null"
IS_RATE = "is_rate"
UNIQUE = "unique"


class Check(NamedTuple):
    """A constraint on one column: not null, between 0 and 1 (nulls allowed), or unique."""

    table_name: str
    column_name: str
    check_name: str


def define_checks(table_name: str, **columns_by_check: Sequence[str]) -> list[Check]:
    """Build a table's checks, e.g. `define_checks("runs", not_null=["seed"], unique=["run_id"])`."""
    return [
        Check(table_name, column, check_name)
        for check_name, columns in columns_by_check.items()
        for column in columns
    ]


GOLD_CHECKS = (
    *define_checks(
        "tournament_summary",
        not_null=["run_id", "player", "total_score", "coop_rate", "rank"],
        is_rate=["coop_rate"],
    ),
    *define_checks(
        "matchup_matrix",
        not_null=["run_id", "player", "opponent"],
        is_rate=["player_coop_rate"],
    ),
    *define_checks(
        "behavioral_drift",
        not_null=["round_bucket", "coop_rate"],
        is_rate=["coop_rate", "mutual_coop_rate"],
    ),
    *define_checks(
        "forgiveness_index",
        not_null=["betrayal_responses"],
        is_rate=["forgiveness_rate"],
    ),
    *define_checks(
        "run_catalog", not_null=["run_id", "seed", "created_at"], unique=["run_id"]
    ),
    *define_checks(
        "cross_run_summary",
        not_null=["run_id", "player", "rank"],
        is_rate=["coop_rate"],
    ),
)


def _failure_condition(check: Check) -> Column:
    value = F.col(check.column_name)
    if check.check_name == NOT_NULL:
        return value.isNull()
    if check.check_name == IS_RATE:
        return ~value.between(0, 1)
    raise ValueError(
        f"Unknown check {check.check_name!r}; use {NOT_NULL}, {IS_RATE} or {UNIQUE}."
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count("*").alias("_n_rows"))
    return counts.withColumn(
        "_repeated", F.col(column).isNotNull() & (F.col("_n_rows") > 1)
    )


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail the check; for 'unique', every row with a duplicated value."""
    if check.check_name != UNIQUE:
        return df.where(_failure_condition(check))
    duplicates = _value_counts(df, check.column_name).where("_repeated")
    return join_lookup(df, duplicates, [check.column_name], "left_semi").select(
        *df.columns
    )


def _build_report(
    df: DataFrame, n_rows: Column, failure_conditions: Mapping[Check, Column]
) -> DataFrame:
    failure_counts = F.array(*map(F.count_if, failure_conditions.values()))
    check_fields = (string_array(values) for values in zip(*failure_conditions))
    aggregated = df.agg(
        n_rows.alias("n_rows"),
        F.arrays_zip(*check_fields, failure_counts).alias("lines"),
    )
    results = aggregated.select(
        F.inline("lines").alias(*Check._fields, "n_failures"), "n_rows"
    )
    return results.selectExpr(
        *Check._fields, "n_rows", "n_failures", "n_failures = 0 AS passed"
    )


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = GOLD_CHECKS
) -> DataFrame:
    """Run the checks and return one row per check with its failure count.

    Row-level checks on the same table share one scan. A duplicated value counts as one failure
    regardless of how often it occurs.
    """
    reports = []
    row_checks: dict[str, dict[Check, Column]] = defaultdict(dict)
    for check in checks:
        if check.check_name == UNIQUE:
            value_counts = _value_counts(tables[check.table_name], check.column_name)
            n_rows = F.zeroifnull(F.sum("_n_rows"))
            reports.append(
                _build_report(value_counts, n_rows, {check: F.col("_repeated")})
            )
        else:
            row_checks[check.table_name][check] = _failure_condition(check)
    reports += [
        _build_report(tables[name], F.count("*"), conditions)
        for name, conditions in row_checks.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def run_checks_per_run(
    tables: Mapping[str, DataFrame],
    runs: DataFrame,
    checks: Sequence[Check] = GOLD_CHECKS,
) -> DataFrame:
    """Return `runs` with the arrays `n_rows` and `n_failures`, each holding one count per check.

    The per-run counts sum to those of `run_checks`. For 'unique' this holds only on `run_id`, so
    other columns are rejected. All tables share one shuffle of partial counts.
    """
    flags_by_table: dict[str, list[Column]] = defaultdict(list)
    row_count_exprs, failure_count_exprs = [], []
    for index, check in enumerate(checks):
        if check.check_name == UNIQUE and check.column_name != "run_id":
            raise ValueError(
                f"Whether {check.column_name} is unique cannot be told run by run."
            )
        flag = (
            F.isnotnull("run_id")
            if check.check_name == UNIQUE
            else _failure_condition(check)
        )
        flags_by_table[check.table_name].append(
            flag.eqNullSafe(True).alias(f"flag_{index}")
        )
        flag_count = f"count_if(flag_{index})"
        row_count_exprs.append(f"count(flag_{index})")
        failure_count_exprs.append(
            f"bigint({flag_count} > 1)" if check.check_name == UNIQUE else flag_count
        )
    combined = runs
    for name, flags in flags_by_table.items():
        combined = combined.unionByName(
            tables[name].select("run_id", *flags), allowMissingColumns=True
        )
    return combined.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in runs.columns if name != "run_id"),
        F.expr(f"array({', '.join(row_count_exprs)}) AS n_rows"),
        F.expr(f"array({', '.join(failure_count_exprs)}) AS n_failures"),
    )


def explode_check_results(checks: Sequence[Check]) -> Column:
    """Build an expression that explodes the `run_checks_per_run` arrays into one row per check."""
    results = F.arrays_zip(*map(string_array, zip(*checks)), "n_rows", "n_failures")
    return F.inline(results).alias(*Check._fields, "n_rows", "n_failures")
