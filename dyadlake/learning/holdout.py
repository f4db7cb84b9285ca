"""Train/holdout split by match, so that no side has rows in both sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return a predicate that selects every fifth match of a run's schedule."""
    return F.expr("pmod(match_id, 5) = 4")
