"""A size-bounded Bloom filter that lets rows with no possible match bypass a join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 2**27
# The low bits of a hash select a 64-bit cell. The six bits at each offset select a bit within it.
PROBE_SHIFTS = (24, 30, 36, 42)


class BlockedBloomFilter:
    """A blocked Bloom filter of at most 16 MB over a single-column table of 64-bit hashes.

    There are no false negatives. The number of bits set per hash decreases as the load grows. With
    more hashes than bits, `is_crowded` is true, the filter is not built and every hash passes.
    """

    def __init__(self, hashes: DataFrame, bits_per_hash: int = 64):
        count = hashes.count() + 1
        n_bits = min(64 << (count * bits_per_hash // 64).bit_length(), MAX_BITS)
        self.shifts = PROBE_SHIFTS[: n_bits // (3 * count) + 1]
        self.is_crowded = count > MAX_BITS
        self.cells = (
            np.full(1, -1) if self.is_crowded else self._fill(hashes, n_bits // 64)
        )

    def _fill(self, hashes: DataFrame, n_cells: int) -> np.ndarray:
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in self.shifts
        )
        by_cell = hashes.toDF("hash").groupBy(F.col("hash").bitwiseAND(n_cells - 1))
        indices, masks = by_cell.agg(F.expr(f"bit_or({mask_sql})")).toArrow().columns
        cells = np.zeros(n_cells, np.int64)
        cells[indices.to_numpy()] = masks.to_numpy()
        return cells

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for hashes that are definitely not in the table."""
        cells = self.cells[hashes & (len(self.cells) - 1)]
        found = 1
        for shift in self.shifts:
            found = found & (cells >> (hashes >> shift & 63))
        return found.astype(bool)


def may_match(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is true for rows whose `keys` occur in the materialized `lookup_df`.

    False positives are possible.
    """
    bloom_filter = BlockedBloomFilter(lookup_df.select(F.xxhash64(*keys)))
    if bloom_filter.is_crowded:
        return F.lit(True)

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(hashes.to_numpy()))

    return might_contain(F.xxhash64(*keys))


def without(rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left anti join `rows` with `exclusions`, shuffling only the rows that may match.

    Intended for wide rows, most of which have no match.
    """
    is_candidate = may_match(exclusions, keys)
    false_positives = rows.where(is_candidate).join(exclusions, list(keys), "left_anti")
    return rows.where(~is_candidate).unionByName(false_positives)
