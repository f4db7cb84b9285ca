"""Tests that map-side aggregation during Silver scans matches a group-by over the same rows."""

import pyarrow.parquet as pq
import pytest

from dyadlake.lake import Lake, silver
from dyadlake.operators.enrichment import Sizes
from dyadlake.operators.players import player_totals
from dyadlake.operators.totals import silver_totals
from dyadlake.plans.catalog import JOBS
from dyadlake.settings import MAX_GROUP_ROWS, MAX_TASK_ROWS
from dyadlake.sources.batches import BatchTable
from tests.lakes import files, runs
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_manifest,
    match,
    records,
    rewrite_row,
    session_settings,
    corrupt_files,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Build synthetic Silver data with edge-case IDs, null scores, a split match and a rebuilt run."""
    rounds = match("CDD" * 40, "DC" * 60, run_id="long") + match(
        "X", "C", run_id="unclean"
    )
    for run_id in ("", "001", "it's 100%/é\n"):
        rows = match("CDCCDDCD", "DDCDCCDC", run_id=run_id)
        rows[1]["player_a"], rows[2]["payoff_b"], rows[-1]["cumulative_a"] = (
            "X ",
            None,
            None,
        )
        rounds += [{**row, "cumulative_b": None} for row in rows]
        rounds += [
            rewrite_row(rows[0], round=n, cumulative_a=2**62 + 1) for n in (-(2**31), 0)
        ]
    silver_layer = Lake(spark, str(tmp_path_factory.mktemp("lake"))).silver
    rounds = make_input_df(spark, "match_rounds", rounds)
    with session_settings(spark, {MAX_GROUP_ROWS: 60}):
        silver_layer.enrich_pending(rounds)
    silver_layer.enrich(rounds, spark.sql("SELECT '001' AS run_id"), Sizes(2, 3))
    return silver_layer


@pytest.fixture
def two_runs(tmp_path):
    rounds = match("CDC", "DDC", run_id="a") + match("DD", "CC", run_id="b")
    tables = {
        "run_manifests": [make_manifest("a"), make_manifest("b")],
        "match_rounds": rounds,
    }
    return write_tables(tmp_path, tables)


@pytest.fixture
def no_listing_on_the_driver(monkeypatch):
    original_read_folders = BatchTable.read_folders

    def guarded_read_folders(table, paths):
        assert table.partition != "run_id" or not paths, f"The driver listed {paths}"
        return original_read_folders(table, paths)

    monkeypatch.setattr(BatchTable, "read_folders", guarded_read_folders)


def test_gold_publish_avoids_listing_runs_on_driver(
    spark, two_runs, no_listing_on_the_driver
):
    totals_df = JOBS["gold_publish"](spark, two_runs)
    (drift,) = records(totals_df.where("table_name = 'behavioral_drift'"))
    assert (drift["n_runs"], drift["control_total"]) == (2, 10)


def test_scanned_side_totals_match_row_aggregation(spark, awkward):
    run_subset_df = spark.sql(
        "SELECT explode(array('', '001', 'unclean', 'unknown')) AS run_id"
    )
    for runs_df in (None, run_subset_df):
        actual_df = silver_totals(awkward.scan(runs_df))
        expected_df = silver_totals(awkward.read(runs_df))
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(records(actual_df), records(expected_df))


def test_side_totals_handle_unsorted_rows_and_missing_columns(spark, lake):
    lake.silver.enrich_pending(runs(spark, "a", "b", moves="CDDCC")[1])
    first_path, second_path = files(lake.silver.location())
    pq.write_table(
        pq.ParquetFile(first_path).read()[::-1], first_path, row_group_size=3
    )
    pq.write_table(
        pq.ParquetFile(second_path).read().drop_columns(["payoff", "forgave"]),
        second_path,
    )
    assert_same_rows(
        *(records(silver_totals(s)) for s in (lake.silver.scan(), lake.silver.read()))
    )


def test_large_run_is_scanned_by_multiple_tasks(spark, lake, monkeypatch):
    rounds = [
        row for match_id in range(40) for row in match("CD", "DC", match_id=match_id)
    ]
    with session_settings(spark, {MAX_TASK_ROWS: 4}):
        lake.silver.enrich_pending(make_input_df(spark, "match_rounds", rounds))
    monkeypatch.setattr(silver, "FEWEST_ROWS_PER_TASK", 20)
    monkeypatch.setattr(silver, "SCANNED_ROWS_PER_TASK", 20)
    partition_ids_df = lake.silver.scan()(["round"], iter, "round INT").selectExpr(
        "spark_partition_id()"
    )
    partition_ids = partition_ids_df.collect()
    assert len(partition_ids) == 160
    assert len(set(partition_ids)) > 1


def test_scan_detects_bit_flip_unless_ignoring_corrupt_files(spark, lake, tmp_path):
    (row,) = match("C", "D", run_id="a")
    rounds = [
        {**row, "cumulative_a": int.from_bytes(b"unspoilt", "little")},
        *match("C", "D"),
    ]
    lake.silver.enrich_pending(make_input_df(spark, "match_rounds", rounds))
    (path,) = files(tmp_path / "silver/rounds/batch=1/run_id=a")
    # Simulate corruption by flipping a bit.
    path.write_bytes(path.read_bytes().replace(b"unspoilt", b"unspoilT"))
    with pytest.raises(Exception, match="checksum"):
        silver_totals(lake.silver.scan()).collect()
    corrupt_files([path])
    totals_df = silver_totals(Lake(spark, str(tmp_path), damaged=True).silver.scan())
    assert [total.run_id for total in totals_df.collect()] == ["r", "r"]


def test_streamed_silver_aggregation_avoids_listing_runs_on_driver(
    spark, two_runs, no_listing_on_the_driver
):
    players_df = JOBS["stream_silver"](spark, two_runs)
    assert [tuple(row.values()) for row in records(players_df, "run_id", "player")] == [
        ("a", "x", 3, 2, 1, 1, pytest.approx(13 / 18)),
        ("a", "y", 3, 1, 1, 0, pytest.approx(1 / 9)),
        ("b", "x", 2, 0, 0, 0, 0),
        ("b", "y", 2, 2, 1, 0, 1),
    ]


def test_scanned_player_totals_match_row_aggregation(awkward, lake):
    actual_df = player_totals(awkward.scan())
    expected_df = player_totals(awkward.read())
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(records(actual_df), records(expected_df))
    assert player_totals(lake.silver.scan()).collect() == []
