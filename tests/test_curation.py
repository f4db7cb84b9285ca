"""Tests for selecting comparable runs and copying them into a separate curated lake."""

from dyadlake.lake import Lake
from dyadlake.plans.storage import curate_lake
from tests.lakes import files, read_raw_rows, runs
from tests.support import (
    assert_same_rows,
    match,
    records,
    corrupt_files,
    interrupt_before_write,
)


def test_curated_lake_recovers_from_interruption_and_is_independent_of_source(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    manifests, rounds = runs(spark, "a", "b")
    Lake(spark, source).bronze.ingest(manifests, rounds.union(rounds))
    source_files = files(source)
    interrupt_before_write("silver/commits", curate_lake, spark, source, target)
    report = sorted(curate_lake(spark, source, target).collect())
    assert report == [
        ("a", "copied", None, 4, 0, 4, 2),
        ("b", "duplicate", "a", 0, 0, 0, 0),
    ]
    assert files(source) == source_files

    corrupt_files(source_files)
    run_a_rows = records(rounds.where("run_id = 'a'"))
    assert_same_rows(
        read_raw_rows(f"{target}/bronze/rounds/*/run_id=a"), run_a_rows * 2
    )
    assert len(read_raw_rows(f"{target}/silver/rounds/*/run_id=a")) == 4
    assert Lake(spark, target).sql("SELECT * FROM cross_run_summary").count() == 2
