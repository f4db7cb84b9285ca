"""Tests for per-partition overhead in a lake with many small runs."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from dyadlake.plans import storage
from dyadlake.settings import MAX_LISTED_RUNS
from dyadlake.sources import folders, local_parquet
from dyadlake.sources.batches import BatchTable, make_run_reader
from tests.lakes import files, read_raw_rows, runs
from tests.support import (
    make_call,
    make_input_df,
    make_manifest,
    match,
    corrupt_files,
    tasks_started,
    write_tables,
)

N_RUNS = 150


@pytest.fixture
def table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 32)
    return BatchTable(
        session, str(tmp_path / "log"), "run_id STRING, n BIGINT", partition="run_id"
    )


def test_partition_discovery_task_count_is_capped(spark, table):
    max_tasks = folders.LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    table.write(
        1, table.spark.range(N_RUNS + max_tasks).selectExpr("string(id) run_id", "id n")
    )
    with tasks_started(spark) as tasks_per_stage:
        df = table.read()
    assert tasks_per_stage() == [max_tasks]
    assert len(df.inputFiles()) == N_RUNS + max_tasks


def test_local_write_creates_one_file_per_run_with_spark_partition_names(
    table, tmp_path
):
    input_rows = [
        (run_id, n)
        for run_id in ("", "001", "it's 100%/${x}=\\", "é\n")
        for n in (1, None)
    ]
    df = table.spark.createDataFrame(input_rows, table.schema).coalesce(1)
    table.write(1, df)
    table.extend(2, df)
    local_dirs, spark_dirs = (
        sorted(tmp_path.glob(f"log/batch={batch}/run_id=*")) for batch in (1, 2)
    )
    assert [folder.name for folder in local_dirs] == [
        folder.name for folder in spark_dirs
    ]
    assert [len(list(folder.iterdir())) for folder in local_dirs] == [1] * 4
    assert sorted(
        map(tuple, table.read([1]).drop("batch").collect()), key=str
    ) == sorted(input_rows, key=str)


def test_large_run_preserves_order_across_row_groups(table, tmp_path, monkeypatch):
    monkeypatch.setattr(local_parquet, "ROW_GROUP_BYTES", 1)
    table.write(
        1, table.spark.range(10_000, numPartitions=1).selectExpr("'a' run_id", "id n")
    )
    (path,) = files(tmp_path)
    assert pq.ParquetFile(path).num_row_groups > 1
    assert pq.ParquetFile(path).read()["n"].to_pylist() == list(range(10_000))


def test_detects_bit_flip_in_parquet_page(table, tmp_path):
    value = int.from_bytes(b"unspoilt", "little")
    table.write(1, table.spark.sql(f"SELECT 'a' AS run_id, {value} AS n"))
    (path,) = files(tmp_path)
    # Simulate corruption by flipping one bit of the stored value.
    path.write_bytes(path.read_bytes().replace(b"unspoilt", b"unspoilT"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()
    assert replace(table, skip_damaged=True).read().collect() == []


def test_failed_write_is_invisible_and_can_be_retried(table, tmp_path):
    df = table.spark.range(20_000, numPartitions=1).selectExpr(
        "string(id div 3000) run_id", "id"
    )
    with pytest.raises(Exception, match="on purpose"):
        table.write(
            1,
            df.selectExpr("run_id", "IF(id < 19999, id, raise_error('on purpose')) n"),
        )
    assert table.batches() == []
    table.write(1, df.toDF("run_id", "n"))
    assert table.read().count() == 20_000
    assert not list(tmp_path.rglob("_unfinished*"))


def test_file_control_totals_avoid_one_task_per_run(spark, lake, table):
    n_runs = 40 + folders.LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    lake.silver.enrich_pending(runs(spark, *map(str, range(n_runs)))[1])
    with tasks_started(spark) as tasks_per_stage:
        assert (
            storage._compute_file_control_totals(table.spark, lake, stage=1).count()
            == n_runs
        )
    assert max(tasks_per_stage()) < n_runs


def test_reopen_lake_avoids_one_task_per_run(spark, table, tmp_path, monkeypatch):
    n_runs = 40 + folders.LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    tables = {
        "run_manifests": [make_manifest(str(n)) for n in range(n_runs)],
        "match_rounds": [
            row for n in range(n_runs) for row in match("C", "D", run_id=str(n))
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    monkeypatch.setattr(spark, "newSession", lambda: table.spark)
    with tasks_started(spark) as tasks_per_stage:
        assert storage.reopen_lake(spark, data_dir, cutoffs=()).count() == n_runs
    assert max(tasks_per_stage()) < n_runs


def test_reopen_lake_counts_multiple_small_runs_per_task(
    spark, table, tmp_path, monkeypatch
):
    n_runs = 40 + folders.LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    rounds = [row for n in range(n_runs) for row in match("CX", "DD", run_id=str(n))]
    manifests = [make_manifest(str(n)) for n in range(n_runs + 1)]
    data_dir = write_tables(
        tmp_path, {"run_manifests": manifests, "match_rounds": rounds * 2}
    )
    table.spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    table.spark.conf.set("spark.sql.files.openCostInBytes", "4m")
    monkeypatch.setattr(spark, "newSession", lambda: table.spark)
    with tasks_started(spark) as tasks_per_stage:
        overview = storage.reopen_lake(spark, data_dir, cutoffs=()).collect()
    assert max(tasks_per_stage()) < n_runs
    counts = sorted((run.bronze_rows, run.silver_rows) for run in overview)
    assert counts == [(0, 0)] + [(4, 2)] * n_runs


def test_reading_most_of_a_batch_skips_per_run_existence_checks(
    table, tmp_path, monkeypatch
):
    ids_df = table.spark.range(N_RUNS).selectExpr("string(id) AS run_id", "id")
    table.write(1, ids_df.selectExpr("run_id", "1 AS n"))
    table.write(2, ids_df.where("id = 3").selectExpr("run_id", "2 AS n"))
    corrupt_files(files(tmp_path / "log/batch=1/run_id=5"))
    exists_calls, real_exists = [], folders.exists
    monkeypatch.setattr(
        folders, "exists", lambda *args: exists_calls.append(args) or real_exists(*args)
    )

    commits_df = ids_df.selectExpr("run_id", "IF(id = 3, 2L, 1L) AS batch")
    actual = (
        make_run_reader(commits_df, ids_df.where("id != 5"))(table)
        .select("run_id", "n")
        .collect()
    )
    expected = [(str(run), 2 if run == 3 else 1) for run in range(N_RUNS) if run != 5]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert exists_calls == []


def test_write_counted_does_not_reread_files_above_listed_runs_limit(table, tmp_path):
    table.spark.conf.set(MAX_LISTED_RUNS, 1)
    df = table.spark.range(5, numPartitions=3).selectExpr(
        "string(id div 3) run_id", "id n"
    )
    counts_df = table.write_counted(1, df, n_runs=2)
    corrupt_files(files(tmp_path))
    assert sorted(map(tuple, counts_df.collect())) == [("0", 3), ("1", 2)]


def test_read_packs_small_files_into_few_tasks_and_preserves_caller_session(
    spark, table
):
    table.spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    table.spark.conf.set("spark.sql.files.openCostInBytes", "4m")
    table.spark.conf.set("spark.sql.files.minPartitionNum", 2)
    table.write(1, table.spark.range(N_RUNS).selectExpr("string(id) run_id", "id n"))
    df = table.read()
    with tasks_started(spark) as tasks_per_stage:
        assert sorted(row.n for row in df.collect()) == list(range(N_RUNS))
    assert max(tasks_per_stage()) <= 3
    assert df.sparkSession is table.spark
    assert table.spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_retiring_local_partition_bypasses_jvm(table, tmp_path, scheme, monkeypatch):
    table, special_chars_id = replace(table, path=scheme + table.path), "it's 100%/é"
    table.write(
        1,
        table.spark.createDataFrame([(special_chars_id, 1), ("kept", 2)], table.schema),
    )
    with monkeypatch.context() as patch:
        patch.setattr(folders, "resolve", lambda *args: pytest.fail(f"Resolved {args}"))
        for run_id in (special_chars_id, special_chars_id, "unknown"):
            table.retire(1, run_id)
    assert [row.run_id for row in table.read().collect()] == ["kept"]
    assert len(files(tmp_path / "retired")) == 1


def test_transcripts_prune_round_partitions_of_runs_without_calls(
    spark, lake, tmp_path
):
    calls_df = make_input_df(
        spark, "llm_decisions", [make_call(1, run_id="a"), make_call(2, run_id="c")]
    )
    lake.bronze.ingest(*runs(spark, "a", "b", "c"), calls_df)
    corrupt_files(files(tmp_path / "bronze/rounds/batch=1/run_id=b"))
    actual_df = storage.match_transcripts(spark, str(tmp_path)).select(
        "run_id", "round", "action_a"
    )
    expected = [("a", 1, "C"), ("a", 2, "D"), ("c", 1, "C"), ("c", 2, "D")]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_dictionary_encodes_strings_but_not_integers(table, tmp_path):
    table = replace(table, schema="run_id STRING, n BIGINT, name STRING")
    table.write(1, table.spark.sql("SELECT 'a' AS run_id, 1 AS n, 'x' AS name"))
    (path,) = files(tmp_path)
    row_group = pq.ParquetFile(path).metadata.row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in range(2)] == [
        False,
        True,
    ]


def test_boundary_and_null_integers_round_trip(table, tmp_path):
    table = replace(table, schema="run_id STRING, n BIGINT, small INT, absent INT")
    pairs = [
        (-(2**63), 2**31 - 1),
        (2**63 - 1, -(2**31)),
        (None, 0),
        (0, None),
        (-1, 1),
    ] * 120
    input_rows = [
        {"run_id": "a", "n": n, "small": small, "absent": None} for n, small in pairs
    ]
    table.write(1, table.spark.createDataFrame(input_rows, table.schema).coalesce(1))
    assert [row.asDict() for row in table.read().drop("batch").collect()] == input_rows
    assert read_raw_rows(tmp_path) == input_rows
