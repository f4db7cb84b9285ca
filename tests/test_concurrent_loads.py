"""Tests for concurrent producers loading one lake, including commit races and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from dyadlake.lake import Lake
from dyadlake.settings import MAX_LISTED_RUNS
from dyadlake.sources import folders
from dyadlake.sources.batches import BatchTable
from dyadlake.sources.drafts import COMMITS, Draft, TransactionalTables
from dyadlake.sources.run_tables import CommitConflictError
from tests.lakes import files, read_raw_rows, runs
from tests.support import (
    make_call,
    column,
    make_input_df,
    match,
    records,
    session_settings,
    corrupt_files,
)


def receipts(ingest_result):
    return [tuple(row.values()) for row in records(ingest_result.receipts, "run_id")]


def inject_concurrent_commit(monkeypatch, concurrent_write):
    """Run `concurrent_write` just before the next commit. Returns the drafts that try to commit."""
    original_commit, drafts = Draft.commit, []

    def commit_after_concurrent_write(draft, *args):
        drafts.append(draft)
        if len(drafts) == 1:
            concurrent_write()
        return original_commit(draft, *args)

    monkeypatch.setattr(Draft, "commit", commit_after_concurrent_write)
    return drafts


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    tables = TransactionalTables(
        str(tmp_path), {COMMITS: BatchTable(spark, f"{tmp_path}/c", "n INT")}
    )
    barrier = Barrier(6, timeout=60)

    def claim_all(draft_id):
        return [
            (barrier.wait(), tables.claim(batch, draft_id))[1] for batch in range(1, 16)
        ]

    with ThreadPoolExecutor(6) as pool:
        first, *others = pool.map(claim_all, "abcdef")
    assert others == [first] * 5


def test_concurrent_commits_store_each_run_once(spark, tmp_path, monkeypatch):
    barrier = Barrier(3, timeout=300)
    original_commit = Draft.commit

    def commit_after_barrier(draft, *args):
        if draft.base == 0:
            barrier.wait()
        return original_commit(draft, *args)

    def ingest_runs(run_ids):
        return receipts(
            Lake(spark, str(tmp_path)).bronze.ingest(*runs(spark, *run_ids))
        )

    monkeypatch.setattr(Draft, "commit", commit_after_barrier)
    with ThreadPoolExecutor(3) as pool:
        actual = sorted(
            receipt
            for result in pool.map(ingest_runs, ["ab", "bc", "d"])
            for receipt in result
        )
    assert actual == sorted(
        [("b", "skipped", 0, 0), *((run_id, "stored", 2, 0) for run_id in "abcd")]
    )
    raw_rows = read_raw_rows(tmp_path / "bronze/rounds")
    assert sorted(row["run_id"] for row in raw_rows) == list("aabbccdd")
    assert not list((tmp_path / "bronze/drafts").iterdir())


@pytest.mark.parametrize(("taken", "n_commits"), [("z", 2), ("b", 3)])
def test_ingest_retries_only_if_concurrent_commit_has_overlapping_runs(
    spark, lake, monkeypatch, taken, n_commits
):
    drafts = inject_concurrent_commit(
        monkeypatch, lambda: lake.bronze.ingest(*runs(spark, taken, moves="DDD"))
    )
    assert lake.bronze.ingest(*runs(spark, "a", "b")).batch == 2
    assert len(drafts) == n_commits
    counts = lake.bronze.read("rounds").groupBy("run_id").count()
    assert dict(counts.collect()) == {"a": 2, "b": 2, taken: 3}


def test_overlapping_registrations_store_each_manifest_once(spark, lake, monkeypatch):
    inject_concurrent_commit(
        monkeypatch, lambda: lake.bronze.register_manifests(runs(spark, "b", "c")[0])
    )
    lake.bronze.register_manifests(runs(spark, "a", "b")[0])
    assert column(lake.bronze.read("manifests"), "run_id", "run_id") == ["a", "b", "c"]


def test_enrichment_fails_cleanly_on_commit_conflict_and_can_be_retried(
    spark, lake, monkeypatch
):
    lake.bronze.ingest(*runs(spark, "a"))
    inject_concurrent_commit(monkeypatch, lambda: lake.refresh(skip_gold=True))
    with pytest.raises(CommitConflictError):
        lake.refresh(skip_gold=True)
    assert lake.refresh(skip_gold=True).n_enriched_runs == 0
    assert len(read_raw_rows(lake.silver.location())) == 4


def test_next_ingest_completes_load_interrupted_after_claim(spark, lake, monkeypatch):
    original_move = folders.move

    def fail_on_rounds_move(session, path, new_path):
        return (
            1 / 0 if "/rounds/" in new_path else original_move(session, path, new_path)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "move", fail_on_rounds_move)
        lake.bronze.ingest(*runs(spark, "a"))
    assert lake.bronze.read("manifests").isEmpty()

    ingest_result = lake.bronze.ingest(*runs(spark, "a", "b", moves="DDD"))
    assert receipts(ingest_result) == [("a", "skipped", 0, 0), ("b", "stored", 3, 0)]
    assert column(lake.bronze.read("rounds"), "run_id", "run_id") == list("aabbb")


@pytest.mark.parametrize("max_listed_runs", [1, 100])
def test_receipts_and_load_report_return_row_counts_without_reading_data_files(
    spark, lake, tmp_path, max_listed_runs
):
    moves = (
        match("CXD", "CCC", run_id="a") * 2
        + match("C", "C", run_id="b")
        + match("C", "C")
    )
    calls = make_input_df(spark, "llm_decisions", [make_call(1, run_id="a")] * 2)
    with session_settings(spark, {MAX_LISTED_RUNS: max_listed_runs}):
        manifests, _ = runs(spark, "a", "b")
        ingest_result = lake.bronze.ingest_moves(
            manifests, make_input_df(spark, "move_log", moves), calls
        )
        lake.refresh(skip_gold=True)
    for table in ("bronze/rounds", "bronze/llm_raw", "silver/rounds"):
        corrupt_files(files(tmp_path / table))
    stored_receipts = [("a", "stored", 3, 2), ("b", "stored", 1, 0)]
    assert receipts(ingest_result) == [*stored_receipts, ("r", "quarantined", 0, 0)]
    report = [list(row.values()) for row in records(lake.load_report(), "run_id")]
    assert report == [["a", 1, 1, 3, 2, 4, False], ["b", 1, 1, 1, 0, 2, False]]


def test_ingest_retry_reuses_staged_files_of_non_conflicting_runs(
    spark, lake, tmp_path, monkeypatch
):
    def ingest_runs(*run_ids):
        calls = make_input_df(
            spark, "llm_decisions", [make_call(1, run_id=run_id) for run_id in run_ids]
        )
        return lake.bronze.ingest(*runs(spark, *run_ids), calls)

    def list_run_a_files():
        return sorted(
            path.name for path in files(tmp_path) if path.parent.name == "run_id=a"
        )

    staged_files = []
    inject_concurrent_commit(
        monkeypatch, lambda: (staged_files.extend(list_run_a_files()), ingest_runs("b"))
    )
    assert receipts(ingest_runs("a", "b")) == [
        ("a", "stored", 2, 1),
        ("b", "skipped", 0, 0),
    ]
    assert list_run_a_files() == staged_files
    assert column(lake.bronze.read("rounds"), "run_id", "run_id") == list("aabb")
    assert column(lake.bronze.read("llm_raw"), "run_id", "run_id") == list("ab")
    assert not list((tmp_path / "bronze/drafts").iterdir())


def test_ingest_stores_rounds_whose_manifest_was_committed_concurrently(
    spark, lake, monkeypatch
):
    inject_concurrent_commit(
        monkeypatch, lambda: lake.bronze.ingest(runs(spark, "b")[0])
    )
    ingest_result = lake.bronze.ingest(runs(spark, "a")[0], runs(spark, "a", "b")[1])
    assert receipts(ingest_result) == [("a", "stored", 2, 0), ("b", "stored", 2, 0)]
    assert column(lake.bronze.read("rounds"), "run_id", "run_id") == list("aabb")
