"""Test that shard sizes are exact and the shuffle is uniform."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from dyadlake.llm import queries, sharding
from dyadlake.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    read_sample_rows,
)
from tests.support import column, explain_plan, records


def test_communication_matrix_has_exact_marginals_and_hypergeometric_cells():
    sizes = [40, 0, 1, 62]
    samples = np.array([communication_matrix(sizes, 4, seed) for seed in range(2000)])
    assert (samples.sum(axis=2) == sizes).all()
    assert (samples.sum(axis=1) == [26, 26, 26, 25]).all()
    fraction = 25 / 103
    assert samples[:, 3, 3].mean() == pytest.approx(62 * fraction, rel=0.02)
    assert samples[:, 3, 3].var() == pytest.approx(
        62 * fraction * (1 - fraction) * 41 / 102, rel=0.1
    )


@pytest.mark.parametrize(
    ("n_rows", "n_shards"), [(2345, 16), (2345, 1000), (50, 2**21)]
)
def test_shard_layout_matches_round_robin(spark, n_rows, n_shards):
    rows = records(shuffle_into_shards(spark.range(n_rows, numPartitions=7), n_shards))
    expected = sorted((i % n_shards, i // n_shards) for i in range(n_rows))
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected
    assert sorted(row["id"] for row in rows) == list(range(n_rows))


def test_matrix_size_limit_does_not_reduce_task_count(spark, monkeypatch):
    shapes = []

    def matrix_spy(*args):
        matrix = communication_matrix(*args)
        shapes.append(matrix.shape)
        return matrix

    monkeypatch.setattr(sharding, "communication_matrix", matrix_spy)
    monkeypatch.setattr(sharding, "MAX_CELLS", 60)
    sharded_df = shuffle_into_shards(spark.range(20_000, numPartitions=20), 10_000)
    assert set(column(sharded_df.groupBy("shard").count(), "count")) == {2}
    assert shapes == [(20, 3)]


def test_hypergeometric_mean_and_variance_hold_for_large_populations():
    rng, billion = np.random.default_rng(0), 10**9
    n_good = 10 * billion
    n_bad = 30 * billion
    sample_size = 8 * billion
    samples = np.array(
        [hypergeometric(rng, n_good, n_bad, sample_size) for _ in range(3000)]
    )
    assert samples.mean() == pytest.approx(2 * billion, rel=1e-5)
    assert samples.var() == pytest.approx(8 * billion * 0.25 * 0.75 * 0.8, rel=0.1)


def test_slots_are_contiguous_and_uncorrelated_with_input_order(spark):
    df = spark.range(10_007, numPartitions=5)
    rows = records(shuffle_into_shards(df, 4, seed=1), "id")
    shards, slots = (
        np.array([row[name] for row in rows]) for name in ("shard", "slot")
    )
    for shard, size in enumerate([2502, 2502, 2502, 2501]):
        assert sorted(slots[shards == shard]) == list(range(size))
    assert abs(np.corrcoef([range(len(rows)), shards, slots])[0, 1:]).max() < 0.04
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(0.25, abs=0.02)
    assert records(shuffle_into_shards(df, 4, seed=1), "id") == rows
    assert records(shuffle_into_shards(df, 4, seed=2), "id") != rows


def test_shard_assignment_preserves_documents_without_python_udfs(spark, small_dir):
    report_df = queries.shard_assignment(spark, small_dir)
    sizes = {
        row["doc_id"]: len(row["text"].encode()) + 1
        for row in read_sample_rows(small_dir)
    }
    assert sorted((row["doc_id"], row["size"]) for row in records(report_df)) == sorted(
        sizes.items()
    )
    assert "Python" not in explain_plan(report_df)


def test_shard_files_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        shuffle_into_shards(spark.range(300), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        paths = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        parts = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in paths]
        assert all(part == sorted(part) for part in parts)
        assert sorted(sum(parts, [])) == list(range(100))


def test_edge_case_rows_fill_first_shards_and_empty_input_returns_no_rows(spark):
    sharded_df = shuffle_into_shards(make_edge_case_df(spark), 16)
    assert_input_preserved(records(sharded_df), ["shard", "slot"])
    assert column(sharded_df, "shard", "shard") == list(range(13))
    assert records(shuffle_into_shards(make_documents_df(spark, []), 16)) == []
