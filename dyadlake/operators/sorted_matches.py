"""Vectorized cleaning and enrichment of matches that Spark has already partitioned and sorted.

Produces the same rows as the window functions in `enrichment`, in storage order. Each round is
sorted and converted to Arrow once in its raw form, rather than as two rows each twice as wide.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dyadlake.operators.sinks import Batches

CHUNK_BYTES = 4 * 2**20

# All other columns are non-nullable so that writers can skip per-value null tracking.
_NULLABLE_COLUMNS = {
    "run_id",
    "match_id",
    "player",
    "opponent",
    "cumulative_score",
    "reasoning",
    "round_bucket",
    "prev_action",
    "prev_opponent_action",
}


def enrich(batches: Batches, rolling_window: int, bucket_size: int) -> Batches:
    """Yield Silver batches from played rounds sorted by match, round and arrival order."""
    for rounds in _rebatch_by_match(batches):
        yield _enrich_batch(rounds, rolling_window, bucket_size)


def _rebatch_by_match(batches: Batches) -> Batches:
    """Regroup rows into batches of about `CHUNK_BYTES`, splitting only at match boundaries."""
    buffer, n_bytes = [], 0
    for batch in batches:
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES and len(boundaries := _find_match_boundaries(batch)):
            yield pa.concat_batches([*buffer, batch.slice(0, boundaries[-1])])
            buffer = []
            n_bytes = 0
            batch = batch.slice(boundaries[-1])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_match_boundaries(rounds: pa.RecordBatch) -> np.ndarray:
    """Return the row indices where the match key changes."""
    encoded_keys = (pc.run_end_encode(rounds[key]) for key in ("run_id", "match_id"))
    return np.union1d(*(encoded.run_ends.to_numpy() for encoded in encoded_keys))[:-1]


def _mark_series_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each series of consecutive equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def _clean_row_indices(
    rounds: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each clean row's source index, slot b flag and side start flag, in output order."""
    match_idx = np.bincount(
        _find_match_boundaries(rounds), minlength=len(rounds)
    ).cumsum()
    round_num = rounds["round"].to_numpy()
    slot_indices = []
    for slot in "ab":
        scored = np.flatnonzero(
            rounds[f"payoff_{slot}"].is_valid().to_numpy(zero_copy_only=False)
        )
        slot_indices.append(
            scored[_mark_series_starts(match_idx[scored], round_num[scored])]
        )
    row_idx = np.concatenate(slot_indices)
    order = np.argsort(match_idx[row_idx], kind="stable")
    row_idx = row_idx[order]
    is_slot_b = order >= len(slot_indices[0])
    return row_idx, is_slot_b, _mark_series_starts(match_idx[row_idx], is_slot_b)


def _dictionary_encode_letters(
    letters: str, is_second: np.ndarray, is_null: np.ndarray | None = None
) -> pa.Array:
    indices = is_second.view(np.int8)
    dictionary = pa.array(letters, pa.string())
    return pa.DictionaryArray.from_arrays(indices, dictionary, mask=is_null, safe=False)


def _enrich_batch(
    rounds: pa.RecordBatch, rolling_window: int, bucket_size: int
) -> pa.RecordBatch:
    row_idx, is_slot_b, is_side_start = _clean_row_indices(rounds)
    player_idx = row_idx + len(rounds) * is_slot_b
    opponent_idx = row_idx + len(rounds) * ~is_slot_b

    def concat_slots(prefix: str) -> pa.Array:
        return pa.concat_arrays([rounds[f"{prefix}_a"], rounds[f"{prefix}_b"]])

    players = concat_slots("player")
    is_defection = pc.equal(concat_slots("action"), "D").to_numpy(False)
    defected = is_defection[player_idx]
    betrayed = is_defection[opponent_idx]
    provoked = np.roll(betrayed, 1) & ~is_side_start

    end = np.arange(1, len(row_idx) + 1)
    n_moves = end - np.maximum.accumulate((end - 1) * is_side_start)
    n_recent = np.minimum(n_moves, rolling_window)
    prefix_sum = np.concatenate([[0], defected.cumsum()])
    cum_defections, recent_defections = (
        prefix_sum[1:] - prefix_sum[end - n] for n in (n_moves, n_recent)
    )

    round_num = rounds["round"].to_numpy()[row_idx]
    bucket = round_num - (round_num.astype(np.int64) - 1) % bucket_size
    enriched = pa.record_batch(
        {
            "run_id": rounds["run_id"].take(row_idx),
            "match_id": rounds["match_id"].take(row_idx),
            "round": round_num,
            "player_slot": _dictionary_encode_letters("ab", is_slot_b),
            "player": players.take(player_idx),
            "opponent": players.take(opponent_idx),
            "action": _dictionary_encode_letters("CD", defected),
            "opponent_action": _dictionary_encode_letters("CD", betrayed),
            "payoff": concat_slots("payoff").take(player_idx),
            "cumulative_score": concat_slots("cumulative").take(player_idx),
            "reasoning": concat_slots("reasoning").take(player_idx),
            "cooperated": ~defected,
            "betrayed": betrayed,
            "mutual_cooperation": ~defected & ~betrayed,
            "mutual_defection": defected & betrayed,
            "round_bucket": pa.array(bucket.astype(np.int32), mask=bucket < -(2**31)),
            "prev_action": _dictionary_encode_letters(
                "CD", np.roll(defected, 1), is_side_start
            ),
            "prev_opponent_action": _dictionary_encode_letters(
                "CD", provoked, is_side_start
            ),
            "coop_rate_so_far": (n_moves - cum_defections) / n_moves,
            "rolling_coop_rate": (n_recent - recent_defections) / n_recent,
            "defections_so_far": cum_defections,
            "forgave": provoked & ~defected,
            "retaliated": provoked & defected,
        }
    )
    schema = pa.schema(
        field.with_nullable(field.name in _NULLABLE_COLUMNS)
        for field in enriched.schema
    )
    return pa.record_batch(enriched.columns, schema=schema)
