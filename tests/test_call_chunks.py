"""Tests that the cost of a chunk of model calls is independent of the number of chunks."""

from dyadlake.operators.prompts import iter_chunks, send_requests
from tests.support import records_read, session_settings


def make_requests_df(spark, n_requests):
    """Build a DataFrame of synthetic model requests."""
    move_exprs = ("'r' run_id", "id match_id", "'a' slot", "1 round")
    request_exprs = (
        "'m' model",
        "'rules' system_text",
        "'move' prompt",
        "id request_seed",
    )
    return spark.range(n_requests).selectExpr(*move_exprs, *request_exprs)


def test_each_chunk_reads_only_its_own_requests(spark):
    chunks = list(iter_chunks(make_requests_df(spark, 100), 25))
    with records_read(spark) as get_read_count:
        match_ids = [row.match_id for chunk in chunks for row in chunk.collect()]
    assert (len(chunks), get_read_count(), sorted(match_ids)) == (
        4,
        100,
        list(range(100)),
    )


def test_send_requests_uses_one_partition_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": 50 * n_cores}):
        assert (
            send_requests(
                make_requests_df(spark, 100), lambda: str
            ).rdd.getNumPartitions()
            == n_cores
        )
