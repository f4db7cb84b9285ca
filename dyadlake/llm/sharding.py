"""Uniform random shuffle into exactly sized shards, with a single exchange of the rows.

Under a uniformly random permutation, the row counts sent from each partition to each shard follow
a multivariate hypergeometric distribution, so that matrix is sampled first. Each partition then
permutes its rows and distributes them according to its matrix row, and each shard permutes the
rows it receives. With many shards, a matrix column represents a range of consecutive shards, which
is permuted as a whole and then split. This keeps the matrix small without coalescing the input.
The method follows Gustedt, "Efficient sampling of random permutations" (2008).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.llm.columns import nested_literal
from dyadlake.llm.rows import pack_columns, unpack_columns
from dyadlake.settings import require_positive
from dyadlake.sources.scratch import get_checkpoint_dir

# Size limit for the broadcast table of lane offsets and for the matrix literal, which always keeps
# at least one column.
MAX_CELLS = 2**20
MAX_RECEIVERS = 64
NUMPY_POPULATION_LIMIT = 10**9
ROW_NUMBER_BITS = 33


def hypergeometric(
    random: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items in `n_draws` without replacement, for any population size.

    Above NumPy's limit, treat each item as having a uniform random key, with the lowest keys drawn.
    Two binomial samples count the good and bad items with keys below 1/2, halving the problem.
    """
    successes = 0
    while n_good + n_bad >= NUMPY_POPULATION_LIMIT:
        low_good = random.binomial(n_good, 0.5)
        low_bad = random.binomial(n_bad, 0.5)
        if low_good + low_bad > n_draws:
            n_good, n_bad = low_good, low_bad
        else:
            successes = successes + low_good
            n_draws = n_draws - low_good - low_bad
            n_good, n_bad = n_good - low_good, n_bad - low_bad
    return successes + (random.hypergeometric(n_good, n_bad, n_draws) if n_draws else 0)


def communication_matrix(
    partition_sizes: Sequence[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample the row count for each partition and shard. The first shards get the remainder."""
    random = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), n_shards)
    capacity = base_size + (np.arange(n_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), n_shards), np.int64)
    for counts, unassigned in zip(matrix, partition_sizes):
        capacity_after = capacity.sum() - np.cumsum(capacity)
        for shard in range(n_shards):
            counts[shard] = hypergeometric(
                random, capacity[shard], capacity_after[shard], unassigned
            )
            unassigned -= counts[shard]
        capacity -= counts
    return matrix


def _checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint so that retried tasks see the same rows that were counted."""
    context = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def _random_sort_key(seed: int, salt: str) -> Column:
    """Return a non-negative pseudorandom key based on a row's position, not its contents."""
    row_id = F.monotonically_increasing_id()
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), row_id), 1)


def _partition_sizes(rows: DataFrame) -> list[int]:
    sizes = dict(
        rows.select(F.spark_partition_id().alias("id")).groupBy("id").count().collect()
    )
    return [sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)]


def _assign_receivers(
    rows: DataFrame, sizes: Sequence[int], n_receivers: int, seed: int
) -> DataFrame:
    """Permute each partition locally and split it into contiguous ranges, one per `receiver`."""
    range_ends = communication_matrix(sizes, n_receivers, seed).cumsum(axis=1)
    local_ends = nested_literal(range_ends.tolist(), "array<array<long>>")[
        F.col("partition")
    ]
    permuted = rows.withColumn(
        "lot", _random_sort_key(seed, "send")
    ).sortWithinPartitions("lot")
    numbered = permuted.select(
        "row",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() % 2**ROW_NUMBER_BITS).alias("position"),
        _random_sort_key(seed, "receive").alias("lot"),
    )
    preceding_ends = F.filter(local_ends, lambda end: end <= F.col("position"))
    return numbered.select("row", "lot", F.size(preceding_ends).alias("receiver"))


def _shard_and_slot(n_rows: int, n_shards: int) -> dict[str, Column]:
    """Map a row's global `position` to a `shard` and `slot`. The first shards get the remainder."""
    base_size, remainder = divmod(n_rows, n_shards)
    tail_shard = f"(position - {remainder}) div {max(base_size, 1)}"
    shard = f"IF(position < {remainder * (base_size + 1)}, position div {base_size + 1}, {tail_shard})"
    slot = f"position - {shard} * {base_size} - least({shard}, {remainder})"
    return {"shard": F.expr(shard).cast("int"), "slot": F.expr(slot)}


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, adding `shard` and `slot`, the zero-based index within the shard.

    Shard sizes differ by at most one row. Column values are ignored, so nulls and duplicates are
    assigned like any other rows. With fewer rows than shards, the last shards stay empty. The
    result is deterministic for a given `seed` and input partitioning.

    A shard is not limited to one task. Its second permutation sorts by a random key (`lot`) within
    key ranges (`lane`), and the lane sizes determine each lane's starting offset.
    """
    require_positive(n_shards=n_shards)
    checkpointed = _checkpoint_partitions(pack_columns(rows))
    sizes = _partition_sizes(checkpointed)
    n_receivers = min(n_shards, MAX_RECEIVERS, MAX_CELLS // len(sizes) or 1)
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_lanes = min(MAX_CELLS, 16 * n_tasks) // n_receivers + 1
    assigned = _assign_receivers(checkpointed, sizes, n_receivers, seed)
    assigned = assigned.withColumn("lane", F.expr(f"lot div {(2**63 - 1) // n_lanes}"))

    lane_key = ["receiver", "lane"]
    base_size, remainder = divmod(sum(sizes), n_receivers)
    receiver_offset = F.expr(
        f"bigint(receiver) * {base_size} + least(receiver, {remainder})"
    )
    lane_size = F.col("count")
    lane_offset = (
        receiver_offset
        + F.sum(lane_size).over(Window.partitionBy("receiver").orderBy("lane"))
        - lane_size
    )
    lanes = assigned.groupBy(lane_key).count().withColumn("first", lane_offset)
    index_in_lane = F.row_number().over(Window.partitionBy(lane_key).orderBy("lot")) - 1
    indexed = assigned.withColumn("in_lane", index_in_lane).join(
        F.broadcast(lanes), lane_key
    )
    indexed = indexed.withColumn("position", F.expr("first + in_lane"))
    return unpack_columns(indexed, _shard_and_slot(sum(sizes), n_shards))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `shuffle_into_shards` output partitioned by `shard`, each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
