"""Window functions over ordered sequences, including those too large for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dyadlake.operators.positions import with_position
from dyadlake.settings import max_group_rows


@dataclass(frozen=True)
class Scan:
    """Window columns to compute over a sequence, keyed by output column name.

    Attributes:
        sums: Running sum of a non-null value, including the current row.
        totals: Sum of a non-null value over the whole sequence.
        latest: Last non-null value up to and including the current row (forward fill).
        lags: Lagged values as (source, offset), where the source is an input column or one of the
            `sums`. For an input column, a negative offset acts as a lead.
    """

    sums: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    latest: Mapping[str, Column] = field(default_factory=dict)
    lags: Mapping[str, tuple[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class Sequences:
    """Sequences of rows, partitioned by non-null `keys` and sorted by `order`.

    Without `split`, each sequence is one window partition. With it, each sequence is divided into
    blocks that run in separate tasks, with identical results. `skew.route_by_size` picks the mode.
    """

    keys: Sequence[str]
    order: Sequence[str]
    split: bool = False

    def keep_first(self, df: DataFrame, *priority: str) -> DataFrame:
        """Deduplicate on `keys` and `order`, keeping the row that sorts first by `priority`."""
        dedup_keys = [*self.keys, *self.order]
        if self.split:
            values = F.struct(*(name for name in df.columns if name not in dedup_keys))
            first_rows = df.groupBy(*dedup_keys).agg(
                F.min_by(values, F.struct(*priority)).alias("_first")
            )
            return first_rows.select(*dedup_keys, "_first.*").select(*df.columns)
        window = Window.partitionBy(*self.keys).orderBy(*self.order, *priority)
        is_duplicate = F.lit(True)
        for name in self.order:
            is_duplicate &= F.lag(name).over(window).eqNullSafe(F.col(name))
        return (
            df.withColumn("_repeats", is_duplicate)
            .where("NOT _repeats")
            .drop("_repeats")
        )

    def scan(self, df: DataFrame, scan: Scan) -> DataFrame:
        """Add the window columns defined by `scan`. Rows must be unique on `keys` and `order`."""
        if self.split:
            new_columns = [*scan.sums, *scan.latest, *scan.totals, *scan.lags]
            return self._scan_blocks(df, scan).select(*df.columns, *new_columns)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        totals = {
            name: F.sum(value).over(_unbounded_window(window))
            for name, value in scan.totals.items()
        }
        return df.withColumns(
            _running_columns(scan, window)
            | totals
            | _one_pass_lag_columns(scan, window)
        )

    def _scan_blocks(self, df: DataFrame, scan: Scan) -> DataFrame:
        """Compute the window columns over blocks of consecutive rows in parallel.

        Each block is padded with rows from adjacent blocks, up to the largest lag or lead offset.
        The aggregates of all rows before the padding are joined in as one summary row.
        """
        overlap = max((abs(offset) for _, offset in scan.lags.values()), default=0)
        block_size = max(max_group_rows(df.sparkSession), overlap)
        block_keys = [*self.keys, "_block"]
        indexed = with_position(df, [*self.keys, *self.order], "_position")
        first_block, own_block, last_block = (
            F.expr(f"(_position + {shift}) div {block_size}")
            for shift in (-overlap, 0, overlap)
        )

        window = Window.partitionBy(*block_keys).orderBy("_position")
        padded = indexed.withColumn(
            "_block", F.explode(F.sequence(first_block, last_block))
        )
        if scan.sums or scan.totals or scan.latest:
            # Aggregate each row only in the last block that contains it. It then carries over to
            # later blocks only, which avoids double counting in overlapping blocks.
            carryover = self._carried(
                padded, scan, counted=F.col("_block") == last_block
            )
            padded = padded.join(carryover, block_keys).withColumns(
                _running_columns(scan, window)
            )
            padded = padded.withColumns(
                {
                    name: F.col(name) + F.zeroifnull(f"_carried_{name}")
                    for name in scan.sums
                }
                | {name: F.coalesce(name, f"_carried_{name}") for name in scan.latest}
            )
        return padded.withColumns(_lag_columns(scan, window)).where(
            F.col("_block") == own_block
        )

    def _carried(self, padded: DataFrame, scan: Scan, counted: Column) -> DataFrame:
        """Return one row per block with sequence totals and running values from preceding blocks."""
        summaries = padded.groupBy(*self.keys, "_block").agg(
            *(
                F.sum(F.when(counted, value)).alias(name)
                for name, value in {**scan.sums, **scan.totals}.items()
            ),
            *(
                F.max_by(
                    value, F.when(counted & value.isNotNull(), F.col("_position"))
                ).alias(name)
                for name, value in scan.latest.items()
            ),
        )
        block_window = Window.partitionBy(*self.keys).orderBy("_block")
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        return summaries.select(
            *self.keys,
            "_block",
            *(
                F.sum(name).over(_unbounded_window(block_window)).alias(name)
                for name in scan.totals
            ),
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in scan.sums
            ),
            *(
                F.last(name, True).over(preceding_window).alias(f"_carried_{name}")
                for name in scan.latest
            ),
        )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_columns(scan: Scan, window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: F.sum(value).over(running_window) for name, value in scan.sums.items()
    }
    return sums | {
        name: F.last(value, True).over(running_window)
        for name, value in scan.latest.items()
    }


def _lag_columns(scan: Scan, window: WindowSpec) -> dict[str, Column]:
    return {name: F.lag(*lag_args).over(window) for name, lag_args in scan.lags.items()}


def _one_pass_lag_columns(scan: Scan, window: WindowSpec) -> dict[str, Column]:
    """Build lag columns, using a shorter frame for lagged sums to avoid a second window pass."""
    return {
        name: (
            F.sum(scan.sums[source]).over(
                window.rowsBetween(Window.unboundedPreceding, -offset)
            )
            if source in scan.sums
            else F.lag(source, offset).over(window)
        )
        for name, (source, offset) in scan.lags.items()
    }
