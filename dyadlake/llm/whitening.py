"""Whiten embeddings using a covariance matrix that is exact regardless of partitioning.

Vectors are quantised to integers. Tasks use arbitrary-precision integers to sum the squared centred
values of each dimension and of each pairwise sum of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

then gives every cross-covariance. The subtraction would suffer catastrophic cancellation in
floating point, but is exact in integers. Only the d by d matrix is collected to the driver, where
`eigh` decomposes it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.llm.columns import nested_literal
from dyadlake.llm.rows import pack_columns, unpack_columns
from dyadlake.llm.steps import store
from dyadlake.settings import require_positive

BLOCK_ROWS = 1024
# Below this, a block's squared pairwise sums fit in 64 bits. Larger offsets use Python integers.
MAX_NATIVE_OFFSET = 2**25
# Large integers are split into digits of this many bits so Spark can sum them without overflow.
DIGIT_BITS = 32


def quantise(vector: Column, steps: int) -> Column:
    """Map each element `x` to `floor(steps * x)`, clamped to the 64-bit range.

    Returns null if the vector is null or empty, or has a null, NaN or infinite element.
    """
    elements = vector.cast("array<double>")
    is_valid = (F.size(elements) > 0) & F.forall(
        elements, lambda x: F.abs(x) < float("inf")
    )
    return F.when(is_valid, F.transform(elements, lambda x: F.floor(x * steps)))


def _to_matrix(points: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return points.flatten().to_numpy().reshape(len(points), -1)


def _offsets(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Compute `points - origin` exactly, using int64 when the sums of squares cannot overflow."""
    maxima = points.max(axis=0).astype(object)
    minima = points.min(axis=0).astype(object)
    if max(*(maxima - origin), *(origin - minima)) < MAX_NATIVE_OFFSET:
        return points - origin.astype(np.int64)
    return points.astype(object) - origin


def _squared_sums(offsets: np.ndarray) -> np.ndarray:
    """Return a block's sum of squares for each dimension, then for each pairwise sum of them."""
    columns = np.ascontiguousarray(offsets.T)
    pair_sums = (columns[i] + columns[i + 1 :] for i in range(len(columns) - 1))
    return np.concatenate(
        [np.vecdot(columns, columns), *(np.vecdot(s, s) for s in pair_sums)]
    )


def _sum_blocks_exactly(
    points: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], length: int
) -> np.ndarray:
    """Sum the `length` integers returned by `block_fn` element-wise over all blocks of points."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(length, object)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                totals += block_fn(
                    _to_matrix(batch[0][start : start + BLOCK_ROWS])
                ).astype(object)
        signs = np.sign(totals).astype(np.int64)
        remaining = abs(totals)
        shift = 0
        while len(cells := np.flatnonzero(remaining)):
            digits = signs[cells] * (remaining[cells] % 2**DIGIT_BITS).astype(np.int64)
            columns = [cells, np.full(len(cells), shift), digits]
            yield pa.record_batch(columns, ["cell", "shift", "digit"])
            remaining = remaining >> DIGIT_BITS
            shift = shift + DIGIT_BITS

    digits = points.mapInArrow(sum_partition, "cell long, shift long, digit long")
    digit_sums = digits.groupBy("cell", "shift").agg(F.sum("digit")).toArrow()
    cells, shifts, sums = (column.to_numpy() for column in digit_sums.columns)
    totals = np.zeros(length, object)
    np.add.at(totals, cells, sums.astype(object) << shifts.astype(object))
    return totals


@dataclass(frozen=True)
class Moments:
    """Exact integer moments: count `n`, `sums`, and `scatter` (n squared times the covariance)."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance (divisor `n`). This is the only step that rounds."""
        return (self.scatter / max(self.n, 1) ** 2).astype(float)


def compute_moments(points: DataFrame, n: int, dimensions: int) -> Moments:
    """Compute the moments of a single-column table of `n` integer vectors of length `dimensions`.

    Values are centred on the floor of the mean, which keeps them small integers. Each total is then
    corrected by subtracting the square of the mean's known fractional part.
    """
    zero = np.zeros(dimensions, object)
    if n == 0:
        return Moments(0, zero, np.outer(zero, zero))
    sums = _sum_blocks_exactly(
        points, lambda block: _offsets(block, zero).sum(axis=0), dimensions
    )
    origin, remainder = sums // n, sums % n
    i, j = np.triu_indices(dimensions, 1)
    all_remainders = np.append(remainder, remainder[i] + remainder[j])
    squares = _sum_blocks_exactly(
        points,
        lambda block: _squared_sums(_offsets(block, origin)),
        len(all_remainders),
    )
    diagonal, pairwise = np.split(n * squares - all_remainders**2, [dimensions])
    scatter = np.diag(diagonal)
    scatter[i, j] = scatter[j, i] = (pairwise - diagonal[i] - diagonal[j]) // 2
    return Moments(n, sums, scatter)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform for vectors quantised to `steps` levels per unit.

    The columns of `axes` are unit eigenvectors of the covariance, sorted by descending `variances`.
    """

    steps: int
    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.moments.covariance.trace() or 1)

    def point(self, vector: Column) -> Column:
        """Quantise a vector, returning null if it is invalid or not of the fitted length."""
        return F.when(F.size(vector) == len(self.axes), quantise(vector, self.steps))

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantised points, one per row."""
        n, sums = self.moments.n, self.moments.sums
        centred = _offsets(points, sums // n).astype(float) - (sums % n / n).astype(
            float
        )
        return np.einsum("ij,jk->ik", centred, self.axes / np.sqrt(self.variances))

    def deviation(self, point: Column) -> Column:
        """Return the exact squared distance from the mean times n squared, or null beyond 2^63."""
        n = max(self.moments.n, 1)
        means = nested_literal(
            [divmod(total, n) for total in self.moments.sums], "array<array<long>>"
        )

        def centre_and_scale(value: Column, mean: Column) -> Column:
            return F.try_subtract(
                F.try_multiply(F.try_subtract(value, mean[0]), F.lit(n)), mean[1]
            )

        def add_square(total: Column, value: Column) -> Column:
            return F.try_add(total, F.try_multiply(value, value))

        return F.aggregate(
            F.zip_with(point, means, centre_and_scale), F.expr("0L"), add_square
        )


def _principal_components(
    moments: Moments, components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading axes with non-zero variance, and their variances.

    Each axis is oriented so that its largest-magnitude element is positive.
    """
    variances, axes = np.linalg.eigh(moments.covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    selected = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = [np.sign(axis[abs(axis).argmax()]) for axis in axes.T[selected]]
    return axes[:, selected] * signs, variances[selected]


def _max_covariance_error(points: DataFrame, whitening: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    size = len(whitening.variances)
    if size == 0:
        return 0.0

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size + 1, size))
        for batch in filter(len, batches):
            whitened = whitening.project(_to_matrix(batch[0]))
            totals += np.vstack([whitened.sum(axis=0), whitened.T @ whitened])
        yield pa.record_batch(
            [np.arange(totals.size), totals.ravel()], ["cell", "total"]
        )

    cells = (
        points.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(size + 1, size)
    means, products = np.split(totals / whitening.moments.n, [1])
    return float(abs(products - means.T @ means - np.eye(size)).max())


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    steps: int = 256,
) -> tuple[Whitening, float]:
    """Fit on the deduplicated quantised vectors. Return the transform and its measured error.

    The error is the largest absolute entry of the whitened vectors' covariance minus the identity.
    Invalid vectors (see `quantise`) are skipped, as are those that do not have the most common
    length (ties go to the longer). Zero-variance directions cannot be whitened, so the result may
    have fewer than `components` axes (default: all), and has none for fewer than two distinct
    vectors. Axes with equal variances form an arbitrary orthonormal basis of their eigenspace.
    """
    require_positive(steps=steps, components=1 if components is None else components)
    points = store(df.select(quantise(F.col(column), steps).alias("point")).distinct())
    lengths = (
        points.where("point IS NOT NULL")
        .groupBy(F.size("point").alias("length"))
        .count()
    )
    n, dimensions = lengths.agg(F.max(F.struct("count", "length"))).first()[0] or (0, 0)
    points = points.where(F.size("point") == dimensions)
    moments = compute_moments(points, n, dimensions)
    whitening = Whitening(steps, moments, *_principal_components(moments, components))
    return whitening, _max_covariance_error(points, whitening)


def whiten(df: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Add `whitened` (one coordinate per component) and `deviation`, without a shuffle.

    Both are null for vectors that the fit would skip. Duplicate rows are preserved.
    """

    @F.arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        valid = points.drop_null()
        values = (
            whitening.project(_to_matrix(valid)).ravel() if len(valid) else np.empty(0)
        )
        n_valid_before = np.append(
            0, np.cumsum(points.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = (n_valid_before * len(whitening.variances)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values, mask=points.is_null())

    packed = pack_columns(df, whitening.point(F.col(column)).alias("point"))
    point = F.col("point")
    return unpack_columns(
        packed, {"whitened": project(point), "deviation": whitening.deviation(point)}
    )
