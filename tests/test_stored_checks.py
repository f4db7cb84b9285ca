"""Tests for data quality check results persisted per run."""

import pytest

from dyadlake.lake import Lake
from dyadlake.lake.checks import CheckResultStore
from dyadlake.operators.quality import run_checks_per_run, define_checks
from dyadlake.schemas import GOLD
from tests.lakes import files, runs
from tests.support import (
    make_input_df,
    make_manifest,
    records,
    corrupt_files,
    interrupt_before_write,
)


def corrupt_gold_files(lake):
    corrupt_files(path for name in GOLD for path in files(lake.gold.location(name)))


def get_seed_check(refresh_result):
    (check,) = (check for check in refresh_result.checks if check.column_name == "seed")
    return check[3:]


def test_checks_only_changed_runs_and_resumes_after_interruption(spark, lake, tmp_path):
    lake.bronze.ingest(*runs(spark, "a", "b"))
    assert get_seed_check(lake.refresh()) == (2, 0, True, 2, 0, None)
    corrupt_gold_files(lake)

    null_seed_df = make_input_df(
        spark, "run_manifests", [make_manifest("c", seed=None)]
    )
    lake.bronze.ingest(null_seed_df, runs(spark, "c")[1])
    interrupt_before_write("checks/results", lake.refresh)
    restarted_lake = Lake(spark, str(tmp_path))
    assert get_seed_check(restarted_lake.refresh()) == (3, 1, False, 1, 1, "c")

    corrupt_gold_files(lake)
    files_before = files(tmp_path)
    assert get_seed_check(restarted_lake.refresh()) == (3, 1, False, 0, 1, "c")
    assert files(tmp_path) == files_before


def test_republish_replaces_run_results_and_new_checks_recheck_all_runs(
    spark, lake, tmp_path
):
    lake.bronze.ingest(*runs(spark, "a", "b"))
    lake.refresh()
    selected_runs_df = lake.gold.runs().where("run_id = 'b'")
    tables = lake.gold.read_runs(selected_runs_df)
    tables["run_catalog"] = make_input_df(
        spark, "run_manifests", [make_manifest("b", seed=None)] * 2
    )
    lake.gold.publish(tables, selected_runs_df)
    refresh_result = lake.refresh()
    assert get_seed_check(refresh_result) == (3, 2, False, 2, 1, "b")
    assert sorted(check[:6] for check in refresh_result.checks) == sorted(
        lake.check_gold().collect()
    )

    custom_checks = define_checks("run_catalog", is_rate=["seed"])
    custom_store = CheckResultStore(
        spark, f"{tmp_path}/checks", lake.gold, custom_checks
    )
    (report_row,) = custom_store.report(custom_store.update()).collect()
    assert report_row[3:] == (3, 1, False, 3, 1, "a")


def test_per_run_checks_report_zero_for_empty_runs_and_reject_cross_run_uniqueness(
    spark,
):
    tables = {
        "t": spark.sql("VALUES ('a', 0.5), ('a', NULL), ('a', 7.0) AS t(run_id, rate)")
    }
    runs_df = spark.sql("VALUES ('a'), ('b') AS t(run_id)")
    checks = define_checks("t", not_null=["rate"], is_rate=["rate"], unique=["run_id"])
    actual = [
        list(row.values())
        for row in records(run_checks_per_run(tables, runs_df, checks), "run_id")
    ]
    assert actual == [["a", [3, 3, 3], [1, 1, 1]], ["b", [0, 0, 0], [0, 0, 0]]]
    with pytest.raises(ValueError, match="rate is unique"):
        run_checks_per_run(tables, runs_df, define_checks("t", unique=["rate"]))
