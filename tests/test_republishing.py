"""Tests that intermediate results shared by Gold tables are computed only once."""

import pytest

from dyadlake.operators.aggregates import build_gold_tables
from dyadlake.operators.skew import of_runs, make_run_filter
from dyadlake.operators.totals import raw_totals
from dyadlake.settings import MAX_BROADCAST_ROWS
from dyadlake.sources.batches import make_run_reader
from tests.lakes import runs
from tests.support import (
    assert_same_rows,
    explain_plan,
    records,
    session_settings,
    tasks_started,
)


def test_run_reader_starts_no_additional_tasks_per_table(spark, lake):
    lake.bronze.ingest(*runs(spark, "a", "b", "c"))
    lake.refresh()
    store = lake.gold.store
    read_runs = make_run_reader(
        store.runs(), store.runs().where("run_id != 'b'"), "shard"
    )
    with tasks_started(spark) as tasks_per_stage:
        tables = [read_runs(table) for table in store.tables.values()]
    assert tasks_per_stage() == []
    assert all(
        {row["run_id"] for row in records(table)} == {"a", "c"} for table in tables
    )


def test_separately_written_tables_reuse_ranking(spark):
    manifests_df, rounds_df = runs(spark, "a", "b", moves="CDD")
    totals_df = raw_totals(rounds_df)
    separate_tables, combined_tables = (
        build_gold_tables(totals_df, manifests_df, separately=flag)
        for flag in (True, False)
    )
    for name in ("tournament_summary", "cross_run_summary"):
        assert "Window" not in explain_plan(separate_tables[name])
        assert_same_rows(records(separate_tables[name]), records(combined_tables[name]))


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
@pytest.mark.parametrize("asked", [[], [None], ["", "c", "c", None, "unknown"]])
def test_shared_filter_matches_of_runs_for_null_and_duplicate_ids(
    spark, asked, max_broadcast_rows
):
    df = spark.createDataFrame(
        enumerate([None, "", "b", "c", "c", "z"]), "n INT, run_id STRING"
    )
    selected_runs_df = spark.createDataFrame(
        [(run_id,) for run_id in asked], "run_id STRING"
    )
    with session_settings(spark, {MAX_BROADCAST_ROWS: max_broadcast_rows}):
        assert records(make_run_filter(selected_runs_df)(df), "n") == records(
            of_runs(df, selected_runs_df), "n"
        )
