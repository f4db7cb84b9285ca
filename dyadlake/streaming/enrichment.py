"""Incrementally update Silver from a stream of manifests."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dyadlake.lake.silver import Silver
from dyadlake.streaming.live_table import start_foreach_batch


def enrich_announced_runs(
    manifests: DataFrame,
    read_rounds: Callable[[DataFrame], DataFrame],
    silver: Silver,
    checkpoint: str,
    **trigger: Any,
) -> StreamingQuery:
    """Enrich each run when its manifest arrives, which signals that all its rounds are available.

    `read_rounds(runs)` returns raw rounds that include those of `runs`. It is called for every
    micro-batch, so it sees files that arrived after the query started. Completed runs are skipped,
    so a replayed micro-batch or a duplicate manifest is a no-op.
    """

    def enrich_batch(batch_df: DataFrame, _: int) -> None:
        pending_runs = silver.pending(batch_df.select("run_id").distinct())
        silver.enrich(read_rounds(pending_runs), pending_runs)

    return start_foreach_batch(manifests, enrich_batch, checkpoint, **trigger)
