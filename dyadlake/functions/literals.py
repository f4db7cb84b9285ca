"""Array literals sent to the JVM all at once, avoiding the per-element calls that `F.lit` makes."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal from arbitrary strings."""
    return F.from_json(F.lit(json.dumps(list(values))), "ARRAY<STRING>")


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build an IN filter for a long list of arbitrary strings, with Parquet pushdown like `isin`."""
    in_list = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")
