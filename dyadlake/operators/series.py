"""Detection and aggregation of series (consecutive rows with equal keys) in one Arrow batch."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mark_series_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Flag the first row and each row whose `keys` differ from the previous row. Nulls are equal."""
    is_start = np.zeros(len(batch), bool)
    is_start[:1] = True
    for key in keys:
        is_start[pc.run_end_encode(batch[key]).run_ends.to_numpy()[:-1]] = True
    return is_start


def aggregate_series(
    key_batch: pa.RecordBatch,
    is_start: np.ndarray,
    measures: Mapping[str, tuple[str, pa.Array]],
) -> pa.RecordBatch:
    """Return one row per series with its keys and aggregated measures.

    `measures` maps each output column to an Arrow aggregate function name and its input values.
    """
    columns = {name: values for name, (_, values) in measures.items()}
    grouped = pa.table({"series": is_start.cumsum() - 1, **columns}).group_by(
        "series", False
    )
    aggregated = grouped.aggregate(
        [(name, function) for name, (function, _) in measures.items()]
    )
    result = key_batch.take(np.flatnonzero(is_start)[aggregated["series"].to_numpy()])
    for name, (function, _) in measures.items():
        result = result.append_column(
            name, aggregated[f"{name}_{function}"].combine_chunks()
        )
    return result
