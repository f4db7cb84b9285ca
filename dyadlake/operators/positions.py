"""Distributed row numbering and grid generation that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.operators.skew import join_lookup
from dyadlake.sources.scratch import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, restarting for each `within` group.

    The `within` columns must be non-null. Rows are range-partitioned and numbered within each
    partition. Only per-partition statistics are collected, to compute each partition's offset.
    """
    id_columns = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*within, *order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_row"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += n_rows
    position = F.expr(
        f"_row + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    numbered = sorted_df.withColumn(output_column, position)

    if within:
        group_starts = numbered.groupBy(*within).agg(
            F.min(output_column).alias("_start")
        )
        numbered = join_lookup(numbered, group_starts, within)
        numbered = numbered.withColumn(
            output_column, F.col(output_column) - F.col("_start") + 1
        )
    return numbered.select(*df.columns, output_column)


def player_grid(players: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the full player-by-opponent grid, with `row_position` and `column_position`.

    `players` must contain `player`, its 1-based `position` and the grid size `n_players`. Rows are
    repartitioned before being exploded into cells, so no single task holds a whole grid.
    """
    cells = players.repartition(*within, "position").select(
        *within,
        "player",
        F.col("position").alias("row_position"),
        F.explode(F.sequence(F.lit(1), "n_players")).alias("column_position"),
    )
    opponents = players.selectExpr(
        *within, "player AS opponent", "position AS column_position"
    )
    return cells.join(opponents, [*within, "column_position"])
