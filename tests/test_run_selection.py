"""Tests that filtering a log by run skips files containing none of the selected runs."""

import pytest

from dyadlake.operators.skew import filter_by_run_condition
from dyadlake.settings import MAX_LISTED_RUNS
from dyadlake.sources.inputs import read_table
from tests.lakes import runs
from tests.support import column, match, records_read, session_settings, write_tables

N_ROUNDS = 1000


@pytest.fixture
def log(spark, tmp_path_factory):
    """Return the rounds of runs a to e, stored as one file per run."""
    log_dir = tmp_path_factory.mktemp("log")
    for run_id in "abcde":
        rounds = match("C" * N_ROUNDS, "D" * N_ROUNDS, run_id=run_id)
        write_tables(log_dir, {"match_rounds": rounds}, part=run_id)
    return read_table(spark, str(log_dir), "match_rounds")


@pytest.mark.parametrize("max_listed_runs", [1, 100])
def test_ingest_scans_existing_runs_only_for_statistics(
    spark, lake, log, max_listed_runs
):
    lake.bronze.ingest(runs(spark, "a", "b")[0], log.where("run_id < 'c'"))
    with session_settings(spark, {MAX_LISTED_RUNS: max_listed_runs}), records_read(
        spark
    ) as read_count:
        assert lake.bronze.ingest(runs(spark, *"abcde")[0], log)[:3] == (2, 3, 0)
    assert read_count() // N_ROUNDS == 5 + 3
    stored_counts_df = lake.bronze.read("rounds").groupBy("run_id").count()
    assert dict(stored_counts_df.collect()) == dict.fromkeys("abcde", N_ROUNDS)


def test_quarantining_noncontiguous_runs_reads_only_their_files(spark, lake, log):
    with records_read(spark) as read_count:
        assert lake.bronze.ingest(runs(spark, *"bcd")[0], log)[:3] == (1, 3, 2)
    assert read_count() // N_ROUNDS == 5 + 3 + 2
    quarantined_counts_df = (
        lake.bronze.read("quarantine/rounds").groupBy("run_id").count()
    )
    assert dict(quarantined_counts_df.collect()) == dict.fromkeys("ae", N_ROUNDS)


@pytest.mark.parametrize("max_listed_runs", [1, 100])
# Synthetic edge-case IDs; the last one is not valid UTF-8.
@pytest.mark.parametrize("odd_id", ["NULL", "''", r"'it\'s 100% é'", "string(X'FF')"])
def test_run_filter_preserves_edge_case_ids_and_duplicate_rows(
    spark, tmp_path, odd_id, max_listed_runs
):
    runs_df = spark.sql(
        f"VALUES ('a', 0), ('b', 1), ('c', 2), ({odd_id}, 3) AS t(run_id, n)"
    )
    runs_df.union(runs_df).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    with session_settings(spark, {MAX_LISTED_RUNS: max_listed_runs}):
        assert column(
            filter_by_run_condition(df, runs_df, "n > 0").select("n"), "n", "n"
        ) == [1, 1, 2, 2, 3, 3]
        assert filter_by_run_condition(df, runs_df, "false").isEmpty()
