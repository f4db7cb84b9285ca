"""Column expressions for formatting text templates and tokenizing decision reasons."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder with its entry in `values`, or else the column of that name.

    The result is null if any substituted value is null. Unlike `format_string`, this does not
    re-parse the template for every row.
    """
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(values.get(field_name, F.col(field_name)).cast("string"))
    return F.concat(*parts)


def extract_terms(text_col: str) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters, preserving their order."""
    normalized = F.lower(F.regexp_replace(text_col, r"\P{L}+", " "))
    return F.array_remove(F.split(normalized, " "), "")
