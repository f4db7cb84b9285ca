"""Aggregate and window expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def fraction_where(condition: Column, row_filter: Column | None = None) -> Column:
    """Return the fraction of a group's rows that satisfy `condition`, or null if there are no rows.

    If `row_filter` is given, only rows that match it are considered.
    """
    if row_filter is None:
        return F.try_divide(F.count_if(condition), F.count("*"))
    return F.try_divide(F.count_if(condition & row_filter), F.count_if(row_filter))


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Return the ratio of two column sums over a group, or null if the denominator sums to 0."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def sums(*columns: str) -> list[Column]:
    """Return each column's sum, aliased to the column name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def column_means(*columns: str) -> list[Column]:
    """Return each column's unweighted mean, aliased to the column name."""
    return [F.expr(f"avg({name}) AS {name}") for name in columns]


def rank_by(score_col: str, *partition_cols: str) -> Column:
    """Rank rows by descending score with nulls last. Ties share a rank and leave a gap."""
    window = Window.partitionBy(*partition_cols).orderBy(F.desc_nulls_last(score_col))
    return F.rank().over(window).cast("bigint")


def null_if_non_finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))
