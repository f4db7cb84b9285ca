"""Tests for the lake layers: round trips, idempotency, crash recovery and partition pruning."""

import json

import pyarrow.parquet as pq
import pytest

from dyadlake.lake import Lake
from dyadlake.lake.gold import LeaderboardStore
from dyadlake.operators import aggregates
from dyadlake.operators.enrichment import Sizes, enrich_rounds
from dyadlake.plans import audits, gold
from dyadlake.schemas import GOLD
from dyadlake.sources import folders
from dyadlake.sources.inputs import read_tables
from tests.lakes import files, read_raw_rows, runs
from tests.support import (
    assert_same_rows,
    make_call,
    column,
    make_input_df,
    make_manifest,
    match,
    explain_plan,
    records,
    session_settings,
    corrupt_files,
    interrupt_before_write,
)


def test_bronze_round_trips_input_and_quarantines_orphans(spark, lake, odd_dir):
    manifests_df, *log_dfs = read_tables(
        spark, odd_dir, "run_manifests", "match_rounds", "llm_decisions"
    )
    assert lake.bronze.ingest(manifests_df, *log_dfs)[:3] == (
        1,
        manifests_df.count(),
        1,
    )
    assert_same_rows(records(lake.bronze.read("manifests")), records(manifests_df))
    for name, log_df in zip(["rounds", "llm_raw"], log_dfs):
        stored_df = lake.bronze.read(name)
        quarantined_df = lake.bronze.read(f"quarantine/{name}")
        assert_same_rows(
            records(stored_df), records(log_df.where("run_id != 'orphan'"))
        )
        assert_same_rows(
            records(quarantined_df), records(log_df.where("run_id = 'orphan'"))
        )


def test_reingestion_leaves_existing_runs_unchanged(spark, lake, tmp_path):
    lake.bronze.ingest(runs(spark, "a")[0], runs(spark, "a", "late")[1])
    files_before = files(tmp_path)
    assert lake.bronze.ingest(runs(spark, "a")[0], runs(spark, "a", "late")[1])[:3] == (
        1,
        0,
        0,
    )
    assert files(tmp_path) == files_before

    assert lake.bronze.ingest(*runs(spark, "a", "late", moves="DDD"))[:3] == (2, 1, 0)
    assert files(tmp_path).items() > files_before.items()
    assert (
        column(lake.bronze.read("rounds"), "run_id", "run_id")
        == ["a"] * 2 + ["late"] * 3
    )


def test_uncommitted_batch_is_invisible_and_replaced_by_next_ingest(spark, lake):
    calls_df = make_input_df(spark, "llm_decisions", [make_call(1, run_id="a")])
    interrupt_before_write(
        "commits", lake.bronze.ingest, *runs(spark, "a", "b", moves="DDD"), calls_df
    )
    assert lake.bronze.read("rounds").isEmpty()
    assert lake.bronze.read("manifests").isEmpty()

    lake.bronze.ingest(*runs(spark, "a"))
    assert column(lake.bronze.read("rounds"), "action_a", "round") == ["C", "D"]
    assert lake.bronze.read("llm_raw").isEmpty()
    assert (len(lake.expired_folders()), len(lake.expired_folders(draft_days=0))) == (
        0,
        1,
    )


def test_calls_are_json_lines_in_slot_and_round_order_with_explicit_nulls(
    spark, lake, tmp_path
):
    sort_keys = [("b", 1), ("a", 10), ("a", 9)]
    calls = [
        make_call(n, slot=slot, round=rnd, reasoning=None)
        for n, (slot, rnd) in enumerate(sort_keys)
    ]
    lake.bronze.ingest(
        calls=make_input_df(spark, "llm_decisions", calls), require_manifest=False
    )
    (log_file,) = files(tmp_path / "bronze/llm_raw")
    lines = [json.loads(line) for line in log_file.read_text().splitlines()]
    assert [(line["slot"], line["round"]) for line in lines] == sorted(sort_keys)
    assert [line["reasoning"] for line in lines] == [None] * 3


def test_large_call_log_stays_sorted_across_files(spark, lake, tmp_path, tight_limits):
    sort_keys = [(slot, rnd) for rnd in range(1, 200_000, 5000) for slot in "ba"]
    calls = [
        make_call(n, slot=slot, round=rnd) for n, (slot, rnd) in enumerate(sort_keys)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        lake.bronze.ingest(
            calls=make_input_df(spark, "llm_decisions", calls), require_manifest=False
        )
    log_files = sorted(files(tmp_path / "bronze/llm_raw"))
    lines = [
        json.loads(line) for path in log_files for line in path.read_text().splitlines()
    ]
    assert len(log_files) > 1
    assert [(line["slot"], line["round"]) for line in lines] == sorted(sort_keys)


def test_calls_manifest_and_rounds_can_arrive_in_separate_batches(spark, lake):
    manifests_df, rounds_df = runs(spark, "a")
    calls_df = make_input_df(spark, "llm_decisions", [make_call(1, run_id="a")])
    assert lake.bronze.ingest(calls=calls_df, require_manifest=False)[:3] == (1, 1, 0)
    assert lake.bronze.ingest(calls=calls_df)[:3] == (1, 0, 0)
    assert lake.bronze.ingest(manifests_df)[:3] == (2, 1, 0)
    assert lake.refresh(skip_gold=True).n_enriched_runs == 0
    assert lake.bronze.ingest(rounds=rounds_df, calls=calls_df)[:3] == (3, 1, 0)
    assert lake.refresh(skip_gold=True).n_enriched_runs == 1
    (report,) = records(lake.load_report())
    assert list(report.values()) == ["a", 3, 1, 2, 1, 4, False]


def test_read_matches_filters_calls_before_full_json_parse(spark, lake, tmp_path):
    run_id = 'odd,"call_seq":'
    calls = [
        make_call(n, run_id=run_id, match_id=n % 2, prompt=f"match {n % 2}")
        for n in range(4)
    ]
    lake.bronze.ingest(
        calls=make_input_df(spark, "llm_decisions", calls), require_manifest=False
    )
    filtered_df = lake.bronze.read_matches("llm_raw", [run_id], [1])
    assert_same_rows(records(filtered_df), calls[1::2])
    pre_parse_filter = (
        explain_plan(filtered_df).partition("Condition :")[2].partition("\n")[0]
    )
    assert "match_id" in pre_parse_filter
    assert "prompt" not in pre_parse_filter
    assert lake.bronze.read_matches("llm_raw", ["unknown"]).isEmpty()


def test_ingest_moves_is_idempotent_and_quarantines_unscorable_moves(spark, lake):
    first, second = match("CD", "CC", run_id="a")
    (orphan,) = match("C", "C", run_id="b")
    moves_df = make_input_df(
        spark, "move_log", [first, {**second, "round": None}, orphan]
    )
    for _ in range(2):
        lake.bronze.ingest_moves(runs(spark, "a", "unplayed")[0], moves_df)
    assert column(lake.bronze.read("rounds"), "cumulative_a") == [3]
    assert column(lake.bronze.read("manifests"), "run_id") == ["a"]
    quarantined_df = lake.bronze.read("quarantine/moves")
    assert column(quarantined_df, "reason", "run_id") == ["no_round", "no_manifest"]


def test_register_requests_is_idempotent_and_retains_rejections(
    spark, lake, small_dir, tmp_path
):
    requests_df, registry_df = read_tables(
        spark, small_dir, "run_requests", "strategy_registry"
    )
    lake.bronze.register_requests(requests_df, registry_df)
    files_before = files(tmp_path)
    lake.bronze.register_requests(requests_df, registry_df)
    assert files(tmp_path) == files_before

    statuses_df = lake.bronze.read("requests")
    manifests_df = lake.bronze.read("manifests")
    assert manifests_df.count() < statuses_df.count() == requests_df.distinct().count()
    accepted_df = statuses_df.where("status = 'accepted'").select(*manifests_df.columns)
    assert_same_rows(records(manifests_df), records(accepted_df))


def test_legacy_manifests_are_stored_with_original_schema(spark, lake, tmp_path):
    legacy = make_manifest(
        "old", engine_version=1, llm_n_rounds=None, ollama_model=None
    )
    lake.bronze.register_manifests(
        make_input_df(spark, "run_manifests", [legacy, make_manifest("new")])
    )
    stored = [
        row
        for path in files(tmp_path / "bronze/manifests")
        for row in read_parquet_rows(path)
    ]
    assert {row["run_id"]: "ollama_model" in row for row in stored} == {
        "old": False,
        "new": True,
    }

    lake.bronze.ingest(*runs(spark, "new"))
    assert_same_rows(
        records(lake.bronze.read("manifests")), [legacy, make_manifest("new")]
    )


def read_parquet_rows(path):
    return pq.ParquetFile(path).read().to_pylist()


def test_load_decision_lines_is_idempotent_and_quarantines_invalid_text(
    spark, lake, small_dir
):
    (lines_df,) = read_tables(spark, small_dir, "decision_lines")
    for _ in range(2):
        lake.bronze.load_decision_lines(lines_df)
    quarantined_df = lake.bronze.read("quarantine/decision_lines").drop("status")
    rejected_df = lines_df.distinct().join(
        lake.bronze.read("decisions"), "line_seq", "left_anti"
    )
    assert not quarantined_df.isEmpty()
    assert_same_rows(records(quarantined_df), records(rejected_df))


def test_silver_enrichment_is_incremental_and_idempotent(spark, lake, tmp_path):
    assert lake.silver.enrich_pending(runs(spark, "a")[1]) == 1
    files_after_first = files(tmp_path)
    rounds_df = runs(spark, "a", "b")[1].union(runs(spark, "garbled", moves="X")[1])
    assert (
        lake.silver.enrich_pending(rounds_df, Sizes(rolling_window=7, bucket_size=3))
        == 2
    )
    files_after_second = files(tmp_path)
    assert lake.silver.enrich_pending(rounds_df) == 0
    assert (
        files_after_first.items()
        < files_after_second.items()
        == files(tmp_path).items()
    )
    commits = records(lake.silver.runs(), "run_id")
    window_sizes = [
        (commit["rolling_window"], commit["bucket_size"]) for commit in commits
    ]
    assert window_sizes == [(50, 100), (7, 3), (7, 3)]


def test_uncommitted_enrichment_stays_pending_and_is_replaced(spark, lake):
    interrupt_before_write(
        "commits", lake.silver.enrich_pending, runs(spark, "a", "b", moves="DDD")[1]
    )
    assert lake.silver.read().isEmpty()
    _, rounds_df = runs(spark, "a")
    assert lake.silver.enrich_pending(rounds_df) == 1
    assert_same_rows(records(lake.silver.read()), records(enrich_rounds(rounds_df)))


def test_replacing_silver_run_rewrites_only_its_partition(spark, lake, tmp_path):
    lake.silver.enrich_pending(runs(spark, *"abcdefghi")[1], Sizes(rolling_window=1))
    other_rows = records(lake.silver.read().where("run_id != 'e'"))
    files_before = files(tmp_path / "silver")
    partition_files = {
        path for path in files(lake.silver.location()) if path.parent.name == "run_id=e"
    }
    lake.silver.enrich(runs(spark, "a", "e", moves="D")[1], runs(spark, "e")[0])
    assert files_before.keys() - files(tmp_path).keys() == partition_files
    assert len(lake.expired_folders()) == len(partition_files) == 1
    assert [
        row["run_id"] for row in read_raw_rows(f"{lake.silver.location()}/batch=2")
    ] == ["e", "e"]
    assert_same_rows(records(lake.silver.read().where("run_id != 'e'")), other_rows)
    assert column(lake.silver.read().where("run_id = 'e'"), "action") == ["D", "D"]
    assert (
        column(lake.silver.runs(), "rolling_window", "run_id")
        == [1] * 4 + [50] + [1] * 4
    )

    lake.silver.enrich(runs(spark, "e", moves="X")[1], runs(spark, "e")[0])
    assert_same_rows(records(Lake(spark, str(tmp_path)).silver.read()), other_rows)
    assert_same_rows(read_raw_rows(lake.silver.location()), other_rows)


def test_restart_retires_stale_files_from_interrupted_rebuild(
    spark, lake, tmp_path, monkeypatch
):
    manifests_df, rounds_df = runs(spark, "a")
    lake.bronze.ingest(manifests_df, rounds_df)
    lake.refresh(skip_gold=True)
    interrupt_before_write("commits", lake.rebuild, manifests_df, Sizes(bucket_size=1))
    lake.refresh(skip_gold=True)
    assert [row["round_bucket"] for row in read_raw_rows(lake.silver.location())] == [
        1
    ] * 4

    real_move = folders.move
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            folders,
            "move",
            lambda *args: 1 / 0 if "/retired/" in args[2] else real_move(*args),
        )
        lake.rebuild(manifests_df, Sizes(bucket_size=1))
    restarted_lake = Lake(spark, str(tmp_path))
    assert column(restarted_lake.silver.read(), "round_bucket", "round") == [1, 1, 2, 2]
    restarted_lake.refresh(skip_gold=True)
    assert [row["round_bucket"] for row in read_raw_rows(lake.silver.location())] == [
        1,
        2,
        1,
        2,
    ]


def test_silver_files_are_sorted_and_single_run_reads_prune_partitions(
    spark, lake, tmp_path
):
    lake.bronze.ingest(*runs(spark, *"abcdefghi", moves="CDDCDCCD"))
    lake.refresh(skip_gold=True)
    for path in files(tmp_path / "silver/rounds"):
        sort_keys = [
            (row["match_id"], row["player_slot"], row["round"])
            for row in read_parquet_rows(path)
        ]
        assert sort_keys == sorted(sort_keys)

    for layer in ("bronze", "silver"):
        layer_files = files(tmp_path / layer / "rounds")
        other_files = [path for path in layer_files if path.parent.name != "run_id=e"]
        assert other_files
        corrupt_files(other_files)
    selected_runs_df, _ = runs(spark, "e")
    for df in (
        lake.silver.read(selected_runs_df),
        lake.bronze.read_runs("rounds", selected_runs_df),
    ):
        assert set(column(df, "run_id")) == {"e"}
        assert ["/run_id=e/" in path for path in df.inputFiles()] == [True]


def test_rebuild_preserves_silver_runs_missing_from_bronze(spark, lake):
    manifests_df, rounds_df = runs(spark, "a")
    lake.silver.enrich_pending(rounds_df)
    assert lake.rebuild(manifests_df, Sizes(bucket_size=1)) == 0
    assert lake.silver.read().count() == 4


def test_any_run_id_is_a_valid_partition_value(spark, lake):
    run_ids = ["", "001", "1", "a/b=c", "50% *?[x]", "null", "{a,b}", "_x", "a b"]
    lake.bronze.ingest(*runs(spark, *run_ids, "other"))
    lake.refresh(skip_gold=True)
    assert lake.rebuild(runs(spark, *run_ids)[0], Sizes(bucket_size=1)) == len(run_ids)
    bucket_sums_df = lake.silver.read().groupBy("run_id").sum("round_bucket")
    assert dict(bucket_sums_df.collect()) == dict.fromkeys(run_ids, 6) | {"other": 4}


def test_refresh_resumes_after_interruption_and_updates_sql_views(spark, lake):
    query = "SELECT DISTINCT run_id FROM cross_run_summary JOIN silver_rounds USING (run_id)"
    lake.bronze.ingest(*runs(spark, "a"))
    interrupt_before_write("cross_run_summary", lake.refresh)
    with pytest.raises(
        LookupError, match="Gold is missing tournament_summary, .*run_summary;"
    ):
        lake.sql(query)

    result = lake.refresh()
    assert (result.n_enriched_runs, len(result.checks), result.failed_checks) == (
        0,
        24,
        [],
    )
    assert column(lake.sql(query), "run_id") == ["a"]

    null_seed_df = make_input_df(
        spark, "run_manifests", [make_manifest("b", seed=None)]
    )
    lake.bronze.ingest(null_seed_df, runs(spark, "b")[1])
    failed_checks = lake.refresh().failed_checks
    assert [check.column_name for check in failed_checks] == ["seed"]
    assert column(lake.failing_rows(failed_checks[0]), "run_id") == ["b"]
    assert column(lake.sql(query), "run_id", "run_id") == ["a", "b"]
    assert spark.table("run_catalog").count() == 2
    assert pq.read_table(lake.gold.location("run_catalog")).num_rows == 2


def test_gold_publishes_atomically_without_rescanning_old_rounds(
    spark, lake, tmp_path, caplog
):
    lake.bronze.ingest(*runs(spark, "a"))
    lake.refresh()
    corrupt_files(files(tmp_path / "silver/rounds") | files(tmp_path / "bronze/rounds"))
    initial_gold_files = files(tmp_path / "gold")

    lake.bronze.ingest(*runs(spark, "b", moves="CCC"))
    interrupt_before_write("run_catalog", lake.refresh)
    assert {
        run_id for name in GOLD for run_id in column(lake.table(name), "run_id")
    } == {"a"}
    gold.tournament_summary(spark, str(tmp_path))
    assert "is behind" in caplog.text

    assert lake.refresh().n_published_runs == 1
    assert lake.is_current()
    assert files(tmp_path / "gold").items() > initial_gold_files.items()
    assert column(lake.table("match_results"), "final_score", "run_id") == [5, 5, 9, 9]
    assert column(lake.table("tournament_summary"), "total_score", "run_id") == [
        5,
        5,
        9,
        9,
    ]

    lake.rebuild(runs(spark, "b")[0], Sizes(bucket_size=1))
    lake.publish_gold()
    assert lake.table("behavioral_drift").count() == 2 + 6
    for name in GOLD:
        assert_same_rows(
            read_raw_rows(tmp_path / "gold" / name), records(lake.table(name))
        )

    files_before = files(tmp_path)
    assert lake.refresh()[:2] == (0, 0)
    rebuild_check_files = files(tmp_path / "checks/results/batch=3")
    assert files(tmp_path) == files_before | rebuild_check_files


def test_replacing_gold_run_rewrites_only_its_shard(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr("dyadlake.lake.gold.RUNS_PER_SHARD", 2)
    lake.bronze.ingest(*runs(spark, *"abcdefghijkl"))
    lake.refresh()
    lake.rebuild(runs(spark, "e")[0], Sizes(bucket_size=1))
    assert lake.publish_gold() == 1
    assert len(read_raw_rows(tmp_path / "gold/run_catalog/batch=2")) <= 4
    assert len(read_raw_rows(tmp_path / "gold/behavioral_drift")) == 11 * 2 + 4


def test_load_summary_reports_pending_runs(spark, lake, tmp_path):
    lake.bronze.ingest(*runs(spark, "a"))
    lake.refresh(skip_gold=True)
    lake.bronze.ingest(*runs(spark, "b"))
    assert column(audits.load_summary(spark, str(tmp_path)), "pending", "run_id") == [
        False,
        True,
    ]


def test_unknown_table_error_lists_valid_names(lake):
    with pytest.raises(LookupError, match="silver_rounds, tournament_summary"):
        lake.table("rounds")


def test_upsert_is_atomic_and_changes_only_target_runs(spark, tmp_path):
    store = LeaderboardStore(spark, str(tmp_path))
    target_runs_df = runs(spark, "b")[0]

    def build_leaderboard(*rows):
        return aggregates.leaderboard(make_input_df(spark, "match_rounds", list(rows)))

    initial_df = build_leaderboard(
        *match("C", "C", run_id="a"), *match("C", "C", "x", "gone", run_id="b")
    )
    store.upsert(initial_df, runs(spark, "a", "b")[0])
    updates_df = build_leaderboard(*match("D", "C", "x", "new", run_id="b"))
    interrupt_before_write("commits", store.upsert, updates_df, target_runs_df)
    assert_same_rows(records(store.read()), records(initial_df))

    rows = records(store.upsert(updates_df, target_runs_df), "run_id", "player")
    assert [(row["player"], row["total_score"], row.pop("change")) for row in rows] == [
        ("x", 3, "kept"),
        ("y", 3, "kept"),
        ("new", 0, "inserted"),
        ("x", 5, "updated"),
    ]
    store.upsert(updates_df, target_runs_df)
    assert_same_rows(records(store.read()), rows)
