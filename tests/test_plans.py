"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from dyadlake.lake import Lake
from dyadlake.operators.enrichment import enrich_rounds
from dyadlake.operators.scoring import score_audit, score_moves
from dyadlake.operators.skew import of_runs
from dyadlake.plans.catalog import JOBS
from dyadlake.settings import MAX_BROADCAST_ROWS
from dyadlake.sources.inputs import read_table, read_tables
from tests.support import explain_plan, records, records_read, session_settings

# One shuffle merges the map-side partial spans, and another co-locates each match's spans.
SPAN_SHUFFLES = 2


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_cleaning_and_enrichment_share_one_scan_and_one_shuffle(spark, small_dir):
    plan = explain_plan(enrich_rounds(read_table(spark, small_dir, "match_rounds")))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)
    assert "In(action_a, [C,D])" in plan


def test_run_filter_is_pushed_down_through_windows(spark, small_dir):
    plan = explain_plan(
        JOBS["tournament_summary"](spark, small_dir).where("run_id = 'r'")
    )
    assert "EqualTo(run_id,r)" in plan


def test_leaderboard_prunes_unused_columns_and_windows(spark, small_dir):
    plan = explain_plan(JOBS["tournament_summary"](spark, small_dir))
    assert "reasoning" not in plan
    assert "lag(" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "match_results",
        "policy_audit",
        "echo_feuds",
        "defection_lock_in",
        "drift_change_points",
    ],
)
def test_per_match_jobs_shuffle_far_fewer_rows_than_they_read(spark, medium_dir, name):
    result_df = JOBS[name](spark, medium_dir)
    plan = explain_plan(result_df)
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        1,
        SPAN_SHUFFLES,
    )
    assert "Python" not in plan

    result_df.toArrow()
    shuffle_counts = re.findall(
        r"ShuffleQueryStage \(\d+\).*rowCount=([\d.E+]+)", explain_plan(result_df)
    )
    assert len(shuffle_counts) == SPAN_SHUFFLES
    assert (
        sum(map(float, shuffle_counts))
        < read_table(spark, medium_dir, "match_rounds").count() / 4
    )


@pytest.mark.parametrize(
    ("operator", "log", "cleaning_shuffles"),
    [(score_moves, "move_log", 1), (score_audit, "match_rounds", SPAN_SHUFFLES)],
)
def test_manifest_join_reuses_cleaning_shuffle_above_broadcast_limit(
    spark, small_dir, operator, log, cleaning_shuffles
):
    no_broadcast_conf = {
        MAX_BROADCAST_ROWS: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, no_broadcast_conf):
        plan = explain_plan(
            operator(*read_tables(spark, small_dir, log, "run_manifests"))
        )
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        2,
        cleaning_shuffles + 1,
    )
    assert "Broadcast" not in plan


def test_selected_run_id_range_is_pushed_down_to_scan(spark, small_dir):
    runs_df = spark.createDataFrame([("b",), ("d",)], "run_id STRING")
    plan = explain_plan(of_runs(read_table(spark, small_dir, "match_rounds"), runs_df))
    assert "GreaterThanOrEqual(run_id,b), LessThanOrEqual(run_id,d)" in plan


def test_load_summary_avoids_sort(spark, small_dir):
    assert (
        count_operators(explain_plan(JOBS["load_summary"](spark, small_dir)), "Sort")
        == 0
    )


@pytest.mark.parametrize("name", ["parse_model_replies", "replay_agreement"])
def test_replies_are_parsed_once_in_jvm(spark, small_dir, name):
    plan = explain_plan(JOBS[name](spark, small_dir))
    assert plan.count("from_json(StructField(action") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["expected_pairings", "ranked_matchup_grid", "compare_runs"],
)
def test_grids_and_series_avoid_cross_joins_and_single_partition(
    spark, small_dir, name
):
    plan = explain_plan(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


def test_silver_scans_raw_rounds_twice_and_bronze_rounds_once(
    spark, medium_dir, tmp_path
):
    rounds_df = read_table(spark, medium_dir, "match_rounds")
    n_rows = rounds_df.count()
    lake = Lake(spark, str(tmp_path))
    with records_read(spark) as raw_read_count:
        JOBS["silver_rounds"](spark, medium_dir)
    lake.bronze.ingest(rounds=rounds_df, require_manifest=False)
    with records_read(spark) as bronze_read_count:
        lake.refresh(skip_gold=True)
    assert raw_read_count() == pytest.approx(2 * n_rows, rel=0.01)
    assert bronze_read_count() == pytest.approx(n_rows, rel=0.01)


@pytest.mark.parametrize("name", ["compare_runs", "rank_pivot"])
def test_run_ids_filter_applies_before_scanning_rounds(spark, medium_dir, name):
    with records_read(spark) as read_count:
        assert records(JOBS[name](spark, medium_dir, run_ids=["unknown"])) == []
    assert read_count() < 1000


def test_render_prompts_shuffles_moves_once(spark, small_dir):
    assert (
        count_operators(
            explain_plan(JOBS["render_prompts"](spark, small_dir)), "Exchange"
        )
        == 1
    )
