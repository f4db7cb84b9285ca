"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

The merged transform preserves the row order of each shard, so a merge only has to determine how
the shards interleave. It sorts by first symbol and refines that order until the rows in each block
share a prefix of the requested length. It reads only the transforms, never the strings.
The method follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
skips resolved blocks as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017). Here a pass may double the prefix length instead of adding one symbol.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Each string has its own terminator. Terminators sort by string index and before all bytes, which
# are encoded as 1-256.
END_SYMBOL = 0
SYMBOL_BITS = 9
# Two ranks and a position must fit in one sort key.
MAX_SHARD_SYMBOLS = 2**21 - 1


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


class Interleave(NamedTuple):
    """The merged order of several transforms, up to a given prefix depth.

    `rows` indexes into the concatenated rows of all shards. `common[i]` is a lower bound on the
    longest common prefix (LCP) length of the suffixes at `i - 1` and `i`. It equals the depth if
    the LCP is at least that long, and is otherwise at least half the LCP length.
    """

    rows: np.ndarray
    common: np.ndarray


def _mark_key_changes(keys: np.ndarray) -> np.ndarray:
    is_new_key = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_new_key[1:])
    return is_new_key


def _split_blocks(
    indices: np.ndarray, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split `indices` into blocks wherever `is_block_start` is true.

    Return each entry's block id (the block's first index) and the offsets of the entries that
    belong to non-singleton blocks.
    """
    is_tied = ~is_block_start
    is_tied[:-1] |= is_tied[1:]
    return np.maximum.accumulate(indices * is_block_start), is_tied.nonzero()[0]


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Build one shard's BWT, sorting suffixes by prefix doubling. Positions include terminators."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[np.cumsum([len(string) + 1 for string in strings]) - 1] = END_SYMBOL
    size = len(text)
    index_bits = len(text).bit_length()
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"A shard must not exceed {MAX_SHARD_SYMBOLS} symbols, got {size}"
        )
    depth = (63 - index_bits) // SYMBOL_BITS
    padded = np.append(text, np.zeros(depth, np.uint16))
    keys, is_unterminated = np.zeros(size, np.int64), np.ones(size, bool)
    for offset in range(depth):
        symbols = padded[offset : offset + size] * is_unterminated
        keys = keys << SYMBOL_BITS | symbols
        is_unterminated = symbols != END_SYMBOL

    def sort_suffixes(
        keys: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        packed = np.sort(keys << index_bits | suffixes)
        return packed & ((1 << index_bits) - 1), _mark_key_changes(packed >> index_bits)

    indices = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    suffixes, is_block_start = sort_suffixes(keys, indices)
    # Suffixes that are equal up to their terminators are already resolved, in string order.
    is_block_start |= ~is_unterminated.take(suffixes)
    while len(indices):
        blocks, tied = _split_blocks(indices, is_block_start)
        suffix_array[indices], rank[suffixes] = suffixes, blocks
        indices, suffixes = indices.take(tied), suffixes.take(tied)
        suffixes, is_block_start = sort_suffixes(
            blocks.take(tied) << index_bits | rank.take(suffixes + depth), suffixes
        )
        depth *= 2
    return BurrowsWheelerTransform(
        symbols=text.take(suffix_array - 1), positions=suffix_array
    )


def _doubling_depths(target: int) -> list[int]:
    """Return prefix lengths from 2 to `target`, doubling or incrementing at each step."""
    if target == 1:
        return []
    return [*_doubling_depths(target - 1 if target % 2 else target // 2), target]


def merge_transforms(shards: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave the `symbols` of several transforms by the first `depth` bytes of each suffix."""
    starts = np.cumsum([0, *map(len, shards)])
    # Inverse LF mapping: the k-th row starting with a symbol maps to its k-th occurrence in the BWT.
    next_row = np.concatenate(
        [
            start + np.argsort(symbols, kind="stable")
            for start, symbols in zip(starts, shards)
        ]
    )
    first_symbols = np.concatenate(shards).take(next_row)
    rows = np.argsort(first_symbols, kind="stable")
    index_bits = len(first_symbols).bit_length()
    indices = np.arange(len(rows))
    active_rows = rows
    first_symbols = first_symbols.take(rows)
    is_block_start = _mark_key_changes(first_symbols) | (first_symbols == END_SYMBOL)
    lcp_bounds = (~is_block_start).astype(np.int32)
    block_by_row = np.empty(len(rows), np.int64)

    # `jump_table` maps each row that is still tied to the row starting `sorted_depth` symbols later.
    sorted_depth, jump_table = 1, next_row.copy()
    for next_depth in _doubling_depths(depth):
        blocks, tied = _split_blocks(indices, is_block_start)
        block_by_row[active_rows] = blocks
        indices = indices.take(tied)
        active_rows = active_rows.take(tied)
        successors = (jump_table if next_depth == 2 * sorted_depth else next_row).take(
            active_rows
        )
        keys = blocks.take(tied) << index_bits | block_by_row.take(successors)
        jump_table[active_rows] = jump_table.take(successors)
        # Each shard's keys are already sorted within a block, so a stable sort merges those runs
        # and preserves their order.
        sort_order = np.argsort(keys, kind="stable")
        rows[indices] = active_rows = active_rows.take(sort_order)
        is_block_start = _mark_key_changes(keys.take(sort_order))
        lcp_bounds[indices.compress(~is_block_start)] = sorted_depth = next_depth
    return Interleave(rows, lcp_bounds)


def find_repeated_windows(
    strings: Sequence[bytes],
    counts: Sequence[int],
    length: int,
    shard_bytes: int = 2**14,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows of `length` bytes that occur at least twice.

    Return the string index, start and stop of each run of consecutive window start offsets.
    String `i` represents `counts[i]` identical strings. A window is repeated if the interval of
    merged rows that begin with it represents two or more occurrences.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    starts = np.cumsum(sizes) - sizes
    shard_bounds = [
        *np.flatnonzero(_mark_key_changes(starts // shard_bytes)),
        len(strings),
    ]
    shards = [
        transform(strings[first:stop])
        for first, stop in zip(shard_bounds, shard_bounds[1:])
    ]
    merged = merge_transforms([shard.symbols for shard in shards], length)
    positions = np.concatenate(
        [starts[first] + shard.positions for first, shard in zip(shard_bounds, shards)]
    )
    positions = positions[merged.rows]

    is_full_window = np.arange(sizes.sum()) < np.repeat(starts + sizes - length, sizes)
    weights = np.repeat(np.minimum(counts, 2).astype(np.int8), sizes) * is_full_window
    interval_ids = np.cumsum(merged.common < length)
    occurrences = np.bincount(interval_ids, weights[positions])
    is_repeated = np.zeros(len(positions) + 1, bool)
    is_repeated[positions[(occurrences > 1)[interval_ids]] + 1] = True
    run_bounds = np.flatnonzero(is_repeated[1:] != is_repeated[:-1])
    string_indices = np.searchsorted(starts, run_bounds[::2], side="right") - 1
    return (
        string_indices,
        run_bounds[::2] - starts[string_indices],
        run_bounds[1::2] - starts[string_indices],
    )
