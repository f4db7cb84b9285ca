"""Event-time helpers that use epoch microseconds to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def period_start(ts_col: str, minutes: int) -> Column:
    """Floor a timestamp to an epoch-aligned period of `minutes`, returning epoch microseconds."""
    return F.expr(
        f"unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {minutes * MICROS_PER_MINUTE:d})"
    )
